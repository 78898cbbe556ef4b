-- Kind and fields of each host log line, read from its white-space separated
-- parts: once stripped at both ends (sizes), once as written (usage).
SELECT line_id, file_name, '20' || substr(file_name, 1, 2) || '-' || substr(file_name, 3, 2) AS src_month, rules, kind,
       regexp_extract(body, '^[0-9]+') AS ts_text, TRY_CAST(regexp_extract(body, '^[0-9]+') AS BIGINT) AS timestamp,
       CASE WHEN kind = 'host' THEN part[2] END AS hostname,
       CASE WHEN kind = 'host' THEN TRY_CAST(regexp_extract(part[4], '^[0-9]+') AS BIGINT) END AS ncpu,
       CASE WHEN kind = 'queue' THEN part[2] END AS queue,
       CASE WHEN kind = 'queue' THEN TRY_CAST(slots[2] AS BIGINT) END AS cores_util,
       CASE WHEN kind = 'queue' THEN TRY_CAST(regexp_extract(slots[3], '^[0-9]+') AS BIGINT) END AS cores_total
FROM (
    SELECT *, CASE WHEN NOT coalesce(regexp_full_match(part[1], '[0-9]+'), false) THEN NULL
                   WHEN length(gap) > 1 AND right(gap, 1) = ' ' AND regexp_full_match(slots[1], '[0-9]+')
                        AND regexp_full_match(slots[2], '[0-9]+') AND left(slots[3], 1) BETWEEN '0' AND '9' THEN 'queue'
                   WHEN left(part[4], 1) BETWEEN '0' AND '9' THEN 'host' END AS kind
    FROM (
        SELECT *, string_split(part[4], '/') AS slots,
               left(substr(body, length(part[1]) + 1), strpos(substr(body, length(part[1]) + 1), part[2]) - 1) AS gap
        FROM (
            SELECT *, regexp_extract_all(body, '[^ \t\r\n\f\v]+') AS part
            FROM (
                SELECT line_id, file_name, 'sizes' AS rules, trim(line, E' \t\r\n\f\v') AS body FROM host_log_lines
                UNION ALL
                SELECT line_id, file_name, 'usage', CASE WHEN NOT regexp_matches(line, '^[ \t\r\n\f\v]') THEN line END FROM host_log_lines
            )
        )
    )
)
