-- Runs of equal capacity of each main queue.
WITH samples AS (
    SELECT * FROM ({queue_samples})
    WHERE cores_total IS NOT NULL AND queue IN (SELECT queuename FROM queue_catalog WHERE queuename = queuetotal)
), flagged AS (
    SELECT *, lag(cores_total) OVER w IS DISTINCT FROM cores_total AS changed FROM samples WINDOW w AS (PARTITION BY queue ORDER BY epoch_s, line_id)
), runs AS (
    SELECT *, sum(CAST(changed AS INT)) OVER (PARTITION BY queue ORDER BY epoch_s, line_id) AS run FROM flagged
)
SELECT queue AS queuetotal, arg_min(line_id, (epoch_s, line_id)) AS first_line_id, min(epoch_s) AS start_s, max(epoch_s) AS end_s,
       any_value(cores_total) AS cores_total, avg(cores_util) AS mean_used
FROM runs GROUP BY queue, run
