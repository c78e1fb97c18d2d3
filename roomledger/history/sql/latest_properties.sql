SELECT * FROM raw_properties
QUALIFY 1 = row_number() OVER (
    PARTITION BY _id
    ORDER BY
        {instant_of(updated_at)} DESC NULLS LAST,
        coalesce(upper(name), 'UNKNOWN') DESC, coalesce(upper(city), 'UNKNOWN') DESC,
        {day_of(lease_start_date)} DESC NULLS LAST, {day_of(lease_end_date)} DESC NULLS LAST,
        {day_of(updated_at)} DESC NULLS LAST, {day_of(deleted_at)} DESC NULLS LAST
)
