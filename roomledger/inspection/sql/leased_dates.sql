SELECT *, {days_between(lease_start_date, lease_end_date + 1)} AS date FROM {sound_leases}
