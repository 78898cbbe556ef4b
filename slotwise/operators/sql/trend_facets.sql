-- Selectable values of the daily table: folded group names and classes, with row counts.
WITH daily AS ({queue_daily_usage})
SELECT 'group' AS facet, regexp_replace(queuetotal, '-pub$', '') AS value, count(*) AS n_rows
FROM daily GROUP BY 2
UNION ALL
SELECT 'class' AS facet, class_util AS value, count(*) AS n_rows
FROM daily GROUP BY 2
