SELECT * FROM {staged_tenancies} WHERE status <> 'CANCELLED' AND check_in_date < check_out_date
