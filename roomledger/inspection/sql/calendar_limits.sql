SELECT min(lease_start_date) AS min_date, max(lease_end_date) AS max_date FROM {staged_properties}
