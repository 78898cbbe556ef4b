-- Kept queue log lines as typed samples.
WITH source_lines AS (SELECT line_id, file_name, line FROM queue_log_lines),
parsed AS ({queue_lines_parsed})
SELECT line_id, src_month, epoch_s, date, queue, cores_util, cores_total
FROM parsed
WHERE n_fields > 0 AND reason IS NULL
