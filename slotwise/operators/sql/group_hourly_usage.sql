-- Per UTC hour and group: mean used slots and mean main-queue capacity.
WITH enriched AS (
    SELECT s.*, c.queuetotal
    FROM ({queue_samples}) s JOIN queue_catalog c ON s.queue IS NOT DISTINCT FROM c.queuename
    WHERE c.queuetotal IS NOT NULL
), hourly AS (
    SELECT make_timestamp(CAST(floor(epoch_s / 3600) * 3600 * 1000000 AS BIGINT)) AS hour, queuetotal,
           avg(cores_util) AS cores_util,
           avg(CASE WHEN queue = queuetotal THEN cores_total END) AS cores_total
    FROM enriched GROUP BY 1, 2
)
SELECT hour, queuetotal, cores_util, cores_total,
       CASE WHEN cores_total IS NULL OR cores_total = 0 THEN NULL ELSE cores_util / cores_total END AS util
FROM hourly
