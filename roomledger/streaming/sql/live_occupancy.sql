SELECT * FROM {monthly_occupancy tenancy_documents=current_tenancies}
