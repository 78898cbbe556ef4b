-- Once every line has arrived, the streamed host line totals equal the batch totals.
SELECT * FROM ({host_usage})
