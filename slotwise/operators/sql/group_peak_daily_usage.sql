-- Per date and group, the poll time with the largest summed used slots (earliest on ties).
WITH enriched AS (
    SELECT s.*, c.queuetotal
    FROM ({queue_samples_once}) s JOIN queue_catalog c ON s.queue IS NOT DISTINCT FROM c.queuename
    WHERE c.queuetotal IS NOT NULL
), polls AS (
    SELECT date, epoch_s, queuetotal, sum(cores_util) AS poll_used
    FROM enriched GROUP BY date, epoch_s, queuetotal
    HAVING sum(cores_util) IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date, queuetotal ORDER BY poll_used DESC, epoch_s ASC) AS rn,
           count(DISTINCT epoch_s) OVER (PARTITION BY date, queuetotal) AS polls
    FROM polls
)
SELECT date, queuetotal, poll_used AS peak_used, epoch_s AS peak_epoch_s, polls
FROM ranked WHERE rn = 1
