-- The day that the date text $1 names, or null if it is unreadable.
CASE
    WHEN $1 NOT LIKE '0000%' AND regexp_full_match(
        $1,
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?'
    )
    THEN try_cast(left($1, 10) AS DATE)
END
