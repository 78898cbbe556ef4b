-- Per date and queue from 2024-12-01: capacity in the queue logs against the sum over hosts.
WITH q AS (
    SELECT date, queue, max(cores_total) AS q_total FROM ({queue_samples})
    WHERE date >= DATE '2024-12-01' GROUP BY date, queue
), polls AS (
    SELECT timestamp, queue, sum(cores_total) AS s FROM ({host_queue_samples}) GROUP BY timestamp, queue
), h AS (
    SELECT DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS date, queue, max(s) AS h_total
    FROM polls WHERE timestamp BETWEEN 1733011200 AND 9223372036 GROUP BY 1, 2
)
SELECT coalesce(q.date, h.date) AS date, coalesce(q.queue, h.queue) AS queue, q.q_total, h.h_total,
       q.q_total - h.h_total AS diff
FROM q FULL OUTER JOIN h ON q.date = h.date AND q.queue = h.queue
