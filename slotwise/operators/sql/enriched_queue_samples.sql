-- Samples left-joined to every catalog row with the same queue name (NULL matches NULL).
WITH samples AS ({queue_samples})
SELECT s.line_id, s.src_month, s.date, s.queue, s.cores_util, s.cores_total, c.queuetotal, c.class_util
FROM samples s LEFT JOIN queue_catalog c ON s.queue IS NOT DISTINCT FROM c.queuename
