WITH totals AS (SELECT count(*) AS available, coalesce(sum(occupied), 0)::BIGINT AS occupied FROM {room_days})
SELECT *
FROM (
    VALUES
        ('stg_properties', 'staging', 'view', (SELECT count(*) FROM raw_properties), NULL, NULL),
        ('stg_rooms', 'staging', 'view', (SELECT count(*) FROM raw_rooms), NULL, NULL),
        ('stg_tenancies', 'staging', 'view', (SELECT count(*) FROM raw_tenancies), NULL, NULL),
        ('dim_date', 'staging', 'table', (SELECT count(*) FROM {calendar_days}), NULL, NULL),
        ('fd_tenancies', 'marts', 'table', (SELECT count(*) FROM {tenancy_facts}), NULL, NULL),
        (
            'fm_occupancy_rate', 'marts', 'table', (SELECT count(*) FROM {monthly_occupancy}),
            (SELECT available FROM totals), (SELECT occupied FROM totals)
        ),
        (
            'fsum_occupancy_rate', 'marts', 'table', (SELECT count(*) FROM {overall_occupancy}),
            (SELECT available FROM totals), (SELECT occupied FROM totals)
        )
) AS inventory (relation_name, layer, stored_as, row_count, available_room_days, occupied_room_days)
