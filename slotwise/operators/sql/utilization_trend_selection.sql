-- The daily trend over `gen` and the folded group with the most daily rows,
-- for classes shared and NULL.
WITH daily AS ({queue_daily_usage}),
folded AS (
    SELECT date, regexp_replace(queuetotal, '-pub$', '') AS queuetotal, class_util, cores_util, cores_total
    FROM daily
), largest AS (
    SELECT queuetotal FROM folded GROUP BY queuetotal ORDER BY count(*) DESC, queuetotal ASC LIMIT 1
), chosen AS (
    SELECT * FROM folded
    WHERE (queuetotal = 'gen' OR queuetotal IN (SELECT queuetotal FROM largest))
      AND (class_util = 'shared' OR class_util IS NULL)
)
SELECT date,
       coalesce(sum(cores_util), 0) AS cores_util,
       coalesce(sum(cores_total), 0) AS cores_total,
       CASE WHEN coalesce(sum(cores_total), 0) = 0 THEN NULL
            ELSE coalesce(sum(cores_util), 0) / sum(cores_total) END AS util
FROM chosen
GROUP BY date
