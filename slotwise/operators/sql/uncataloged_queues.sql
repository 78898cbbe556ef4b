-- Queue names in the logs that no catalog row names exactly, per log kind.
WITH seen AS (
    SELECT 'q' AS source, queue, date FROM ({queue_samples})
    UNION ALL
    SELECT 'h' AS source, queue,
           CASE WHEN timestamp BETWEEN -9223372036 AND 9223372036
                THEN DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) END AS date
    FROM ({host_queue_samples})
)
SELECT source, queue, count(*) AS n_lines, min(date) AS first_date, max(date) AS last_date
FROM seen s
WHERE NOT EXISTS (SELECT 1 FROM queue_catalog c WHERE c.queuename IS NOT DISTINCT FROM s.queue)
GROUP BY source, queue
