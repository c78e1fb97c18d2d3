SELECT * FROM {staged_tenancies} WHERE updated_at BETWEEN check_in_date AND check_out_date - 1
