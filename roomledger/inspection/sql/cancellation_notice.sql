SELECT id, check_in_date - updated_at AS notice_days, check_out_date - check_in_date AS nights
FROM {staged_tenancies}
WHERE status = 'CANCELLED'
