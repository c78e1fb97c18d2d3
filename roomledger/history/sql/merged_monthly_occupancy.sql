SELECT *
FROM {monthly_occupancy
    property_documents=current_properties room_documents=current_rooms tenancy_documents=current_tenancies}
