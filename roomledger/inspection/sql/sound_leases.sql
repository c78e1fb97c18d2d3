SELECT * FROM {staged_properties} WHERE lease_start_date <= lease_end_date
