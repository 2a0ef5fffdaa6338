WITH valid AS (SELECT * FROM geo_records WHERE ID IS NOT NULL AND latitud BETWEEN 100000 AND 900000 AND longitud BETWEEN 4500000 AND 9500000)

, w AS (SELECT CAST(date_trunc('week', load_date) AS DATE) AS week_start, comuna, count(DISTINCT ID) AS customers
        FROM valid GROUP BY 1, 2)
SELECT a.week_start, a.comuna, a.customers, coalesce(b.customers, 0) AS prev_customers,
       a.customers - coalesce(b.customers, 0) AS change
FROM w a LEFT JOIN w b ON b.week_start = a.week_start - 7 AND a.comuna IS NOT DISTINCT FROM b.comuna
