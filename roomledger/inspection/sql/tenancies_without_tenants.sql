SELECT * EXCLUDE (tenant_id) FROM {staged_tenancies}
