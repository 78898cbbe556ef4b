-- Month-by-month results stacked: the same rows as one run over all months.
SELECT * FROM ({queue_daily_usage})
