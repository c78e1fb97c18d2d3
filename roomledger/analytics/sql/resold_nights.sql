WITH given_up AS (
    SELECT room_id, {days_between(check_in_date, check_out_date)} AS date
    FROM {staged_tenancies}
    WHERE status = 'CANCELLED'
)
SELECT
    property_name, month,
    count(*) AS cancelled_room_days, sum(occupied)::BIGINT AS resold_room_days, avg(occupied) AS resale_rate
FROM {room_days}
SEMI JOIN given_up USING (room_id, date)
GROUP BY property_name, month
