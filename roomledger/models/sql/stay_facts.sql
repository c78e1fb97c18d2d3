SELECT * FROM {tenancy_facts staged_tenancies=stays}
