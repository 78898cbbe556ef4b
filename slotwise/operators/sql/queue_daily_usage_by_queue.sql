-- Per date and single queue: mean and peak used slots, latest capacity, ratio.
WITH samples AS ({queue_samples_once}),
latest AS (
    SELECT date, queue, cores_total,
           row_number() OVER (PARTITION BY date, queue ORDER BY epoch_s DESC, line_id DESC) AS rn
    FROM samples WHERE cores_total IS NOT NULL
), agg AS (
    SELECT date, queue, avg(cores_util) AS mean_used, max(cores_util) AS max_used, count(*) AS n_samples
    FROM samples GROUP BY date, queue
)
SELECT a.date, a.queue, a.mean_used, a.max_used, l.cores_total AS last_total,
       CASE WHEN l.cores_total IS NULL OR l.cores_total = 0 THEN NULL ELSE a.mean_used / l.cores_total END AS util,
       a.n_samples
FROM agg a
LEFT JOIN latest l ON l.rn = 1 AND l.date IS NOT DISTINCT FROM a.date AND l.queue IS NOT DISTINCT FROM a.queue
