-- Queue lines of the host logs (each line stripped at both ends) with the
-- name and core count of the latest host line before them in the same file.
WITH typed AS (
    SELECT * FROM ({host_line_fields}) WHERE rules = 'sizes'
), carried AS (
    SELECT *,
           last_value(CASE WHEN kind = 'host' THEN line_id END IGNORE NULLS)
               OVER (PARTITION BY file_name ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS host_id
    FROM typed WHERE kind IS NOT NULL
)
SELECT q.line_id, q.src_month, q.timestamp, h.hostname, h.ncpu, q.queue, q.cores_util, q.cores_total
FROM carried q LEFT JOIN typed h ON h.line_id = q.host_id
WHERE q.kind = 'queue'
