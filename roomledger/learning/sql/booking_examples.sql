-- The tenancies that the booking models learn from or score.
SELECT
    id AS tenancy_id,
    status = 'CANCELLED' AS cancelled,
    check_out_date - check_in_date AS nights,
    check_in_date < DATE '2025-01-01' AS is_past
FROM (SELECT DISTINCT * FROM {staged_tenancies})
QUALIFY count(*) OVER (PARTITION BY id) = 1 AND nights > 0
