WITH
    properties AS {staged_properties},
    rooms AS {staged_rooms},
    findings AS (
        SELECT 'raw_properties' AS table_name, id, unnest([
            CASE WHEN NOT EXISTS (FROM rooms WHERE property_id = properties.id) THEN 'no_rooms' END,
            CASE
                WHEN lease_end_date - lease_start_date IS NULL THEN 'missing_date'
                WHEN lease_end_date < lease_start_date THEN 'inverted_dates'
            END
        ]) AS problem
        FROM properties
        UNION ALL
        SELECT 'raw_rooms', id, CASE
            WHEN property_id IS NULL THEN 'missing_parent'
            WHEN property_id NOT IN (SELECT id FROM properties) THEN 'unknown_parent'
        END
        FROM rooms
        UNION ALL
        SELECT 'raw_tenancies', id, unnest([
            CASE
                WHEN room_id IS NULL THEN 'missing_parent'
                WHEN room_id NOT IN (SELECT id FROM rooms) THEN 'unknown_parent'
            END,
            CASE
                WHEN check_out_date - check_in_date IS NULL THEN 'missing_date'
                WHEN check_out_date < check_in_date THEN 'inverted_dates'
                WHEN check_out_date = check_in_date THEN 'zero_nights'
            END
        ])
        FROM {staged_tenancies}
    )
SELECT table_name, id, problem, count(*) AS row_count FROM findings WHERE problem IS NOT NULL GROUP BY ALL
