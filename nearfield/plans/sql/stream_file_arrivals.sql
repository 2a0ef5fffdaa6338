SELECT source, load_date, min(landed_at) AS first_landed_at, count(*) AS file_count,
       CASE WHEN epoch(min(landed_at)) < ((load_date - DATE '1970-01-01') + 1) * 86400 + 6 * 3600
            THEN 'on_time' ELSE 'late' END AS status
FROM landings GROUP BY source, load_date
