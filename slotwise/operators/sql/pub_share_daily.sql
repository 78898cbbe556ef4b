-- Per date and base group: the group's and its -pub group's use and capacity side by side.
WITH daily AS ({queue_daily_usage}),
own AS (
    SELECT date, queuetotal AS base, sum(cores_util) AS own_used, sum(cores_total) AS own_total
    FROM daily GROUP BY date, queuetotal
), pub AS (
    SELECT date, regexp_replace(queuetotal, '-pub$', '') AS base, sum(cores_util) AS pub_used, sum(cores_total) AS pub_total
    FROM daily WHERE queuetotal LIKE '%-pub' GROUP BY 1, 2
)
SELECT o.date, o.base, o.own_used, o.own_total, p.pub_used, p.pub_total
FROM own o JOIN pub p ON p.date = o.date AND p.base = o.base
