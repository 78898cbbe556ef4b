-- Per group, its longest run of calendar-adjacent dates at or above 90 percent use.
WITH daily AS ({queue_daily_usage}),
ratio AS (
    SELECT queuetotal, date,
           CASE WHEN sum(cores_total) IS NULL OR sum(cores_total) = 0 THEN NULL
                ELSE sum(cores_util) / sum(cores_total) END AS u
    FROM daily GROUP BY queuetotal, date
), busy AS (
    SELECT queuetotal, date, date - CAST(row_number() OVER (PARTITION BY queuetotal ORDER BY date) AS INTEGER) AS run
    FROM ratio WHERE u >= 0.9
), runs AS (
    SELECT queuetotal, run, min(date) AS start_date, count(*) AS length FROM busy GROUP BY queuetotal, run
), best AS (
    SELECT queuetotal, length, start_date,
           row_number() OVER (PARTITION BY queuetotal ORDER BY length DESC, start_date ASC) AS rn,
           sum(length) OVER (PARTITION BY queuetotal) AS days_busy
    FROM runs
)
SELECT queuetotal, length AS longest, start_date, CAST(days_busy AS BIGINT) AS days_busy
FROM best WHERE rn = 1
