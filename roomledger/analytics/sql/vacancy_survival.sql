WITH
    spells AS {spell_report distinct_room_days=observed_room_days},
    used AS (SELECT * FROM spells WHERE state = 'occupied'),
    vacancies AS (
        SELECT quarter(gap.first_day)::INT AS start_quarter, gap.days, next.room_id IS NOT NULL AS was_relet
        FROM spells AS gap
        JOIN used AS prior ON prior.room_id = gap.room_id AND prior.last_day + 1 = gap.first_day
        LEFT JOIN used AS next ON next.room_id = gap.room_id AND next.first_day - 1 = gap.last_day
        WHERE gap.state = 'vacant'
    ),
    lengths AS (
        SELECT
            start_quarter,
            days,
            sum(count(*)) OVER (PARTITION BY start_quarter ORDER BY days DESC)::BIGINT AS at_risk,
            count(*) FILTER (was_relet) AS relet,
            count(*) FILTER (NOT was_relet) AS censored
        FROM vacancies
        GROUP BY start_quarter, days
    )
SELECT *, product(1 - relet / at_risk) OVER (PARTITION BY start_quarter ORDER BY days) AS still_vacant FROM lengths
