SELECT date, id FROM {leased_dates}
