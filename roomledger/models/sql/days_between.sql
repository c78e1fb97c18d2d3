-- One row per day from $1 up to but excluding $2.
unnest(range($1, $2, INTERVAL 1 DAY))::DATE
