SELECT * FROM {current_documents(raw_tenancies, tenancy_updates)}
