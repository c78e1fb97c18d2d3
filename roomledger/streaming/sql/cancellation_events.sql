SELECT
    update_id, tenancy_id, if(is_cancelled, 'cancelled', 'reinstated') AS event_type,
    check_in - edited_on AS notice_days
FROM {tenancy_versions}
QUALIFY is_cancelled <> lag(is_cancelled, 1, false) OVER (
    PARTITION BY tenancy_id ORDER BY edited_at NULLS FIRST, update_id
)
