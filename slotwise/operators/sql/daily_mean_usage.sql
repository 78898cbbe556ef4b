-- Mean used slots and sample count per file month, date and group.
WITH enriched AS ({enriched_queue_samples})
SELECT src_month, date, queuetotal, avg(cores_util) AS cores_util, count(*) AS n_samples
FROM enriched
WHERE queuetotal IS NOT NULL
GROUP BY src_month, date, queuetotal
