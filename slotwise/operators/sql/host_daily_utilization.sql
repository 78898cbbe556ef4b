-- Per host and date: polls, mean used slots, largest core count, busy share.
WITH usage AS (SELECT * FROM ({host_usage}) WHERE timestamp >= 946684800),
daily AS (
    SELECT hostname, DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS date,
           count(*) AS polls, avg(total_used) AS mean_used, max(ncpu) AS ncpu
    FROM usage GROUP BY 1, 2
)
SELECT hostname, date, polls, mean_used, ncpu,
       CASE WHEN ncpu IS NULL OR ncpu = 0 THEN NULL ELSE mean_used / ncpu END AS busy
FROM daily
