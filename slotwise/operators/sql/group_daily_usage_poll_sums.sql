-- Per date and group: used slots summed per poll time, averaged over polls;
-- capacity is the mean over the day's main-queue rows.
WITH samples AS ({queue_samples_once}),
enriched AS (
    SELECT s.*, c.queuetotal
    FROM samples s JOIN queue_catalog c ON s.queue IS NOT DISTINCT FROM c.queuename
    WHERE c.queuetotal IS NOT NULL
), polls AS (
    SELECT date, epoch_s, queuetotal, sum(cores_util) AS poll_used
    FROM enriched GROUP BY date, epoch_s, queuetotal
), usage AS (
    SELECT date, queuetotal, count(poll_used) AS polls, avg(poll_used) AS cores_util
    FROM polls GROUP BY date, queuetotal
), capacity AS (
    SELECT date, queuetotal, avg(cores_total) AS cores_total
    FROM enriched WHERE queue = queuetotal GROUP BY date, queuetotal
)
SELECT u.date, u.queuetotal, u.polls, u.cores_util, c.cores_total,
       CASE WHEN c.cores_total IS NULL OR c.cores_total = 0 THEN NULL ELSE u.cores_util / c.cores_total END AS util
FROM usage u LEFT JOIN capacity c ON c.date = u.date AND c.queuetotal = u.queuetotal
