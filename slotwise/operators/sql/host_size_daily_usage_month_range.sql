-- The host-size table over the default month range 2025-01 to 2025-03.
SELECT * FROM ({host_size_daily_usage}) WHERE src_month BETWEEN '2025-01' AND '2025-03'
