SELECT
    id AS property_id, deleted_at, lease_end_date,
    if(lease_start_date <= lease_end_date, lease_end_date - greatest(deleted_at, lease_start_date) + 1, 0) AS lost_days
FROM {staged_properties}
WHERE deleted_at <= lease_end_date
