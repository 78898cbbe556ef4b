-- Per log file: timed lines, lines outside the file's month, lines going back in time.
WITH lines AS (
    SELECT line_id, file_name, line FROM queue_log_lines
    UNION ALL
    SELECT line_id, file_name, line FROM host_log_lines
), timed AS (
    SELECT line_id, file_name, TRY_CAST(regexp_extract(line, '^[ \t\r\n\f\v]*([^ \t\r\n\f\v]+)', 1) AS BIGINT) AS t
    FROM lines
    WHERE regexp_full_match(regexp_extract(line, '^[ \t\r\n\f\v]*([^ \t\r\n\f\v]+)', 1), '[0-9]+')
), marked AS (
    SELECT *,
           max(t) OVER (PARTITION BY file_name ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior,
           CASE WHEN t <= 9223372036
                THEN strftime(DATE '1970-01-01' + CAST(floor(t / 86400) AS INTEGER), '%Y%m') END AS month
    FROM timed WHERE t IS NOT NULL
)
SELECT file_name, count(*) AS n_timed,
       count(*) FILTER (WHERE month IS NULL OR month <> '20' || substr(file_name, 1, 4)) AS n_other_month,
       count(*) FILTER (WHERE t < prior) AS n_backwards,
       min(t) AS min_t, max(t) AS max_t
FROM marked GROUP BY file_name
