SELECT property_id, count(*) AS rooms, count(deleted_at) AS deleted FROM {staged_rooms} GROUP BY ALL
