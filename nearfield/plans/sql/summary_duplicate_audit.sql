SELECT customer_id, event_type, count(*) AS occurrences FROM summary_history
GROUP BY customer_id, event_type HAVING count(*) > 1
ORDER BY occurrences DESC, customer_id, event_type LIMIT 20
