-- Kept samples with a line written twice into one file parsed once
-- (the copy with the lowest line_id stands for it).
WITH source_lines AS (
    SELECT min(line_id) AS line_id, file_name, line FROM queue_log_lines GROUP BY file_name, line
),
parsed AS ({queue_lines_parsed})
SELECT line_id, src_month, epoch_s, date, queue, cores_util, cores_total
FROM parsed
WHERE n_fields > 0 AND reason IS NULL
