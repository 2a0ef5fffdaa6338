SELECT *, strftime(processing_date, '%G-W%V') AS iso_week FROM summary_history
WHERE strftime(processing_date, '%G-W%V') = '2025-W08'
