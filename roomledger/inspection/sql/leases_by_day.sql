SELECT date, property_city, count(*) AS leases FROM {leased_dates} GROUP BY ALL
