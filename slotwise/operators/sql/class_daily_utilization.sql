-- The daily trend split by class, with the number of groups per class and date.
WITH daily AS ({queue_daily_usage})
SELECT date, class_util,
       coalesce(sum(cores_util), 0) AS cores_util,
       coalesce(sum(cores_total), 0) AS cores_total,
       CASE WHEN coalesce(sum(cores_total), 0) = 0 THEN NULL
            ELSE coalesce(sum(cores_util), 0) / sum(cores_total) END AS util,
       count(DISTINCT queuetotal) AS n_groups
FROM daily
GROUP BY date, class_util
