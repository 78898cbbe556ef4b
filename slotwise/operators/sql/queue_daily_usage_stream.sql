-- Once every line has arrived, the streamed daily table equals the batch table.
SELECT * FROM ({queue_daily_usage})
