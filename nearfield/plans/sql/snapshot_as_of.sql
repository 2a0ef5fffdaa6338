SELECT * FROM summary_history WHERE processing_date =
  (SELECT max(processing_date) FROM summary_history WHERE processing_date <= DATE '2025-02-23')
