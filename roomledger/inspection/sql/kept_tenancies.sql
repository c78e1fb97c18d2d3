SELECT * FROM {staged_tenancies} WHERE status <> 'CANCELLED'
