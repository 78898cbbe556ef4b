-- Per date and queue: hosts carrying it and used slots by host size.
WITH rows AS (
    SELECT *, DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS date
    FROM ({host_queue_samples}) WHERE hostname IS NOT NULL AND timestamp >= 946684800
)
SELECT date, queue, count(DISTINCT hostname) AS hosts,
       coalesce(sum(CASE WHEN ncpu < 32 THEN cores_util END), 0) AS small_used,
       coalesce(sum(CASE WHEN ncpu >= 32 AND ncpu < 64 THEN cores_util END), 0) AS mid_used,
       coalesce(sum(CASE WHEN ncpu >= 64 THEN cores_util END), 0) AS large_used,
       coalesce(sum(CASE WHEN ncpu IS NULL THEN cores_util END), 0) AS unknown_used
FROM rows GROUP BY date, queue
