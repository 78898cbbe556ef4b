-- Per calendar month and group: days reported, mean daily use and capacity, ratio.
WITH daily AS ({queue_daily_usage}),
monthly AS (
    SELECT date_trunc('month', date)::DATE AS month, queuetotal, count(DISTINCT date) AS days,
           avg(cores_util) AS mean_used, avg(cores_total) AS mean_total
    FROM daily GROUP BY 1, 2
)
SELECT month, queuetotal, days, mean_used, mean_total,
       CASE WHEN mean_total IS NULL OR mean_total = 0 THEN NULL ELSE mean_used / mean_total END AS util
FROM monthly
