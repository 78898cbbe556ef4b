-- Host queue samples reporting more used slots than the queue has on that host.
SELECT line_id, src_month, timestamp, hostname, queue, cores_util, cores_total, cores_util - cores_total AS excess
FROM ({host_queue_samples})
WHERE cores_util > cores_total
