-- Host and queue lines (size rules) with the latest host line at or before them in their file.
WITH typed AS (
    SELECT * FROM ({host_line_fields}) WHERE rules = 'sizes'
), carried AS (
    SELECT *,
           last_value(CASE WHEN kind = 'host' THEN line_id END IGNORE NULLS)
               OVER (PARTITION BY file_name ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS host_line_id
    FROM typed WHERE kind IS NOT NULL
)
SELECT c.line_id, c.src_month, c.kind, c.host_line_id, h.timestamp AS host_timestamp, h.hostname, h.ncpu
FROM carried c LEFT JOIN carried h ON h.line_id = c.host_line_id
