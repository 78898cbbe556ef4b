-- The trend read back from the stored daily table equals the trend itself.
SELECT * FROM ({utilization_trend})
