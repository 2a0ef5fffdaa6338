WITH repaired AS (
    SELECT DISTINCT customer_id, comuna, event_type, nearby_count, avg_distance_m, min_distance_m, max_distance_m,
           processing_date, CAST(date_trunc('week', processing_date) AS DATE) AS week_start
    FROM summary_history
)
SELECT *, count(*) OVER (PARTITION BY customer_id, event_type, processing_date) > 1 AS conflict
FROM repaired
