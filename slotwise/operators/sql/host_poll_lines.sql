-- Host lines by the outage rule: first field all digits, third field an
-- architecture beginning linux-; down when the fifth field is -.
WITH fields AS (
    SELECT line_id, file_name, regexp_extract_all(line, '[^ \t\r\n\f\v]+') AS t FROM host_log_lines
)
SELECT line_id, file_name, TRY_CAST(t[1] AS BIGINT) AS t, t[2] AS hostname, t[3] AS arch,
       CASE WHEN regexp_full_match(t[4], '[0-9]+') THEN TRY_CAST(t[4] AS BIGINT) END AS ncpu,
       coalesce(t[5] = '-', false) AS down
FROM fields
WHERE regexp_full_match(t[1], '[0-9]+') AND starts_with(t[3], 'linux-')
