-- Daily usage summed over the groups of each owner.
WITH owners AS (SELECT queuename, min(owner) AS owner FROM queue_catalog WHERE queuename = queuetotal GROUP BY queuename)
SELECT date, owner, coalesce(sum(cores_util), 0) AS cores_util, coalesce(sum(cores_total), 0) AS cores_total,
       CASE WHEN sum(cores_total) <> 0 THEN coalesce(sum(cores_util), 0) / sum(cores_total) END AS util
FROM ({queue_daily_usage}) LEFT JOIN owners ON queuename = queuetotal
GROUP BY date, owner
