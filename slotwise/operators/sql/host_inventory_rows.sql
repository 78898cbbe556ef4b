-- Inventory rows (blank-and-tab fields): each BIP queue line beside its
-- linux-x64 host's fields, plus one row per host line with no queue line.
WITH fields AS (
    SELECT line_id, file_name,
           '20' || substr(file_name, 1, 2) || '-' || substr(file_name, 3, 2) AS src_month,
           regexp_extract_all(line, '[^ \t]+') AS t
    FROM host_log_lines
), kinds AS (
    SELECT *,
           CASE WHEN t[3] = 'linux-x64' THEN 'host'
                WHEN t[3] = 'BIP' AND regexp_full_match(t[4], '[0-9]+/[0-9]+/[0-9]+') THEN 'queue' END AS kind
    FROM fields
), carried AS (
    SELECT *,
           last_value(CASE WHEN kind = 'host' THEN line_id END IGNORE NULLS)
               OVER (PARTITION BY file_name ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS host_id
    FROM kinds WHERE kind IS NOT NULL
), queue_rows AS (
    SELECT q.src_month, q.line_id, h.t[1] AS time, h.t[2] AS host, h.t[4] AS cores, h.t[6] AS MEMTOT, h.t[7] AS MEMUSE,
           q.t[2] AS queue,
           TRY_CAST(string_split(q.t[4], '/')[2] AS BIGINT) AS used,
           q.t[5] AS drained,
           TRY_CAST(string_split(q.t[4], '/')[3] AS BIGINT) AS total,
           q.host_id AS host_line_id
    FROM carried q LEFT JOIN carried h ON h.line_id = q.host_id
    WHERE q.kind = 'queue'
), lone_hosts AS (
    SELECT h.src_month, h.line_id, h.t[1] AS time, h.t[2] AS host, h.t[4] AS cores, h.t[6] AS MEMTOT, h.t[7] AS MEMUSE,
           NULL::VARCHAR AS queue, NULL::BIGINT AS used, NULL::VARCHAR AS drained, NULL::BIGINT AS total,
           h.line_id AS host_line_id
    FROM carried h
    WHERE h.kind = 'host'
      AND NOT EXISTS (SELECT 1 FROM carried q WHERE q.kind = 'queue' AND q.host_id = h.line_id)
)
SELECT * FROM queue_rows
UNION ALL
SELECT * FROM lone_hosts
