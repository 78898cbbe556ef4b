-- The daily table over the default month range 2024-11 to 2025-02.
SELECT * FROM ({queue_daily_usage}) WHERE src_month BETWEEN '2024-11' AND '2025-02'
