SELECT
    'OVERLAPPING TENANCIES' AS qc_check, room_id,
    a.id AS tenancy_a, a.check_in_date AS a_check_in, a.check_out_date AS a_check_out,
    b.id AS tenancy_b, b.check_in_date AS b_check_in, b.check_out_date AS b_check_out,
    overlap_days
FROM {overlapping_rows}
WHERE a.id < b.id
