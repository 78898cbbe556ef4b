-- Once every line has arrived, the running reject counts equal the batch counts.
SELECT * FROM ({queue_reject_counts})
