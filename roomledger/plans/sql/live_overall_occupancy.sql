SELECT * FROM {overall_occupancy calendar_days=live_calendar_days}
