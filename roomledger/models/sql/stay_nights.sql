SELECT *, {days_between(check_in_date, check_out_date)} AS date FROM {stays}
