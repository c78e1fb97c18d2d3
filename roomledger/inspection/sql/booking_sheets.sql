SELECT room_id, check_in_date, check_out_date, id, status
FROM {allocated_tenancies}
ORDER BY room_id, check_in_date NULLS FIRST, check_out_date NULLS FIRST, id
