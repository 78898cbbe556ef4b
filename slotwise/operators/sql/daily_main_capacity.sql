-- Capacity and class of the first main-queue line per file month, date and group.
WITH enriched AS ({enriched_queue_samples}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY src_month, date, queuetotal
                                 ORDER BY line_id, class_util ASC NULLS LAST) AS rn
    FROM enriched WHERE queue = queuetotal
)
SELECT src_month, date, queuetotal, line_id AS first_line_id, cores_total, class_util
FROM ranked WHERE rn = 1
