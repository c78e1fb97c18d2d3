SELECT * FROM {tenancy_facts tenancy_documents=current_tenancies}
