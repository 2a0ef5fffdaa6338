SELECT comuna, event_type, count(DISTINCT customer_id) AS customer_count,
       CAST(sum(nearby_count) AS BIGINT) AS proximity_events
FROM summary_history WHERE processing_date >= DATE '2025-02-17'
GROUP BY comuna, event_type ORDER BY proximity_events DESC, comuna NULLS LAST, event_type
