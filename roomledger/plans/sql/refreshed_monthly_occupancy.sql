SELECT *
FROM {monthly_occupancy
    property_documents=loaded_properties room_documents=loaded_rooms tenancy_documents=loaded_tenancies}
