SELECT
    property_id,
    property_name,
    month,
    count(*) AS available_room_days,
    sum(occupied)::BIGINT AS occupied_room_days,
    round(occupied_room_days / available_room_days * 10000) / 10000 AS occupancy_rate
FROM {room_days
    property_documents=latest_properties room_documents=latest_rooms tenancy_documents=latest_tenancies}
GROUP BY property_id, property_name, month
