-- Lines written two or more times into one file, trailing whitespace ignored.
WITH lines AS (
    SELECT line_id, file_name, regexp_replace(line, '[ \t\r\n\f\v]+$', '') AS line FROM queue_log_lines
    UNION ALL
    SELECT line_id, file_name, regexp_replace(line, '[ \t\r\n\f\v]+$', '') AS line FROM host_log_lines
)
SELECT file_name, line, count(*) AS copies, min(line_id) AS first_line_id
FROM lines WHERE line <> ''
GROUP BY file_name, line
HAVING count(*) >= 2
