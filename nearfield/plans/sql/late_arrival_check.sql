WITH span AS (SELECT min(load_date) AS lo, max(load_date) AS hi FROM landings),
cal AS (SELECT s.source, CAST(d AS DATE) AS load_date
        FROM (SELECT DISTINCT source FROM landings) s, span,
             generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS t(d)),
per AS (SELECT source, load_date, min(landed_at) AS first_landed_at, count(*) AS file_count
        FROM landings GROUP BY source, load_date)
SELECT c.source, c.load_date, p.first_landed_at, coalesce(p.file_count, 0) AS file_count,
       CASE WHEN p.first_landed_at IS NULL THEN 'missing'
            WHEN epoch(p.first_landed_at) < ((c.load_date - DATE '1970-01-01') + 1) * 86400 + 6 * 3600
            THEN 'on_time' ELSE 'late' END AS status
FROM cal c LEFT JOIN per p ON c.source = p.source AND c.load_date = p.load_date
