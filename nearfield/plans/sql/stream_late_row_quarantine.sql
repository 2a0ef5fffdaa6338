SELECT *, CAST(floor((epoch(landed_at) - (((load_date - DATE '1970-01-01') + 1) * 86400 + 6 * 3600)) / 60) AS BIGINT)
         AS lateness_minutes
FROM geo_records
WHERE epoch(landed_at) >= ((load_date - DATE '1970-01-01') + 1) * 86400 + 6 * 3600
