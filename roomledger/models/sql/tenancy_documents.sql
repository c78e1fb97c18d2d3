SELECT * FROM raw_tenancies
