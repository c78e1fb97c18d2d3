SELECT * FROM raw_tenancies
QUALIFY 1 = row_number() OVER (
    PARTITION BY _id
    ORDER BY
        {instant_of(updated_at)} DESC NULLS LAST,
        room_id DESC NULLS LAST, tenant_id DESC NULLS LAST,
        {day_of(check_in_date)} DESC NULLS LAST, {day_of(check_out_date)} DESC NULLS LAST,
        coalesce(upper(status), 'UNKNOWN') DESC
)
