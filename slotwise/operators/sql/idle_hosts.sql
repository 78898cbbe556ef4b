-- Hosts with no slot in use at any poll of a day while carrying queue lines that day.
WITH usage AS (
    SELECT *, DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS date
    FROM ({host_usage}) WHERE timestamp >= 946684800
), daily AS (
    SELECT hostname, date, count(*) AS polls, max(ncpu) AS ncpu, max(total_used) AS top
    FROM usage GROUP BY hostname, date
), carried AS (
    SELECT DISTINCT hostname,
           CASE WHEN timestamp BETWEEN -9223372036 AND 9223372036
                THEN DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) END AS date
    FROM ({host_queue_samples}) WHERE hostname IS NOT NULL
)
SELECT d.hostname, d.date, d.polls, d.ncpu
FROM daily d JOIN carried c ON c.hostname = d.hostname AND c.date = d.date
WHERE d.polls >= 2 AND d.top = 0
