-- The stored daily table read back: the daily table without the file month.
SELECT date, queuetotal, cores_util, cores_total, util, class_util FROM ({queue_daily_usage})
