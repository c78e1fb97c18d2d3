WITH monthly AS (SELECT *, occupied_room_days / available_room_days AS rate FROM {monthly_occupancy})
SELECT
    this.property_name,
    this.month,
    this.rate AS occupancy_rate,
    max(past.rate) FILTER (age = 1) AS previous_month_rate,
    max(past.rate) FILTER (age = 12) AS previous_year_rate,
    sum(past.occupied_room_days) FILTER (age < 12) / sum(past.available_room_days) FILTER (age < 12)
        AS trailing_12m_rate,
    count(*) FILTER (age < 12) AS trailing_months
FROM monthly AS this
JOIN monthly AS past ON past.property_name = this.property_name AND past.month <= this.month,
    LATERAL (SELECT date_diff('month', past.month, this.month) AS age)
GROUP BY this.property_name, this.month, this.rate
