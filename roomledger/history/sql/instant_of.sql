-- The moment, in UTC, that the date text $1 names, or null if it is unreadable.
{day_of($1)}
    + coalesce(try_cast(regexp_extract($1, '[T ]([\d:.]{8,15})', 1) AS TIME), TIME '00:00:00')
    - coalesce(try_cast(ltrim(regexp_extract($1, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL), INTERVAL 0 DAY)
