SELECT
    id,
    lease_end_date - lease_start_date + 1 AS lease_days,
    lease_days / (SELECT count(*) FROM {calendar_days}) AS calendar_share
FROM {sound_leases}
