-- Per date and group: polls with both a main-queue and a member row, mean
-- main and member use, and the share of polls where main covers members.
WITH enriched AS (
    SELECT s.*, c.queuetotal
    FROM ({queue_samples_once}) s JOIN queue_catalog c ON s.queue IS NOT DISTINCT FROM c.queuename
    WHERE c.queuetotal IS NOT NULL AND s.cores_util IS NOT NULL
), polls AS (
    SELECT date, epoch_s, queuetotal,
           sum(CASE WHEN queue = queuetotal THEN cores_util END) AS main_used,
           sum(CASE WHEN queue <> queuetotal THEN cores_util END) AS member_used
    FROM enriched GROUP BY date, epoch_s, queuetotal
)
SELECT date, queuetotal, count(*) AS polls, avg(main_used) AS mean_main, avg(member_used) AS mean_member,
       avg(CASE WHEN main_used >= member_used THEN 1.0 ELSE 0.0 END) AS main_covers
FROM polls
WHERE main_used IS NOT NULL AND member_used IS NOT NULL
GROUP BY date, queuetotal
