-- Hours in which a group ran at 95 percent of its capacity or more.
SELECT hour, queuetotal, util FROM ({group_hourly_usage}) WHERE util >= 0.95
