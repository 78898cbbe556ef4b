-- Per file month, lines rejected as too wide, with a bad time, or on 1970-01-01.
WITH source_lines AS (SELECT line_id, file_name, line FROM queue_log_lines),
parsed AS ({queue_lines_parsed})
SELECT src_month,
       count(*) FILTER (WHERE reason = 'too_wide') AS n_too_wide,
       count(*) FILTER (WHERE reason = 'bad_time') AS n_bad_time,
       count(*) FILTER (WHERE reason = 'epoch_day') AS n_epoch_day
FROM parsed
GROUP BY src_month
