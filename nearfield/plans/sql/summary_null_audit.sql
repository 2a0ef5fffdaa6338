SELECT count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
       count(*) FILTER (WHERE comuna IS NULL) AS null_comuna,
       count(*) FILTER (WHERE event_type IS NULL) AS null_event_type
FROM summary_history
