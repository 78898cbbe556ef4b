-- Every host log line classified under the size, usage and inventory rules.
WITH fields AS (
    SELECT line_id, src_month, max(kind) FILTER (WHERE rules = 'sizes') AS sizes, max(kind) FILTER (WHERE rules = 'usage') AS usage
    FROM ({host_line_fields}) GROUP BY line_id, src_month
), split AS (
    SELECT line_id, regexp_extract_all(line, '[^ \t]+') AS t FROM host_log_lines
)
SELECT line_id, src_month, coalesce(sizes, 'other') AS kind_sizes, coalesce(usage, 'other') AS kind_usage,
       CASE WHEN t[3] = 'linux-x64' THEN 'host'
            WHEN t[3] = 'BIP' AND regexp_full_match(t[4], '[0-9]+/[0-9]+/[0-9]+') THEN 'queue' ELSE 'other' END
           AS kind_inventory
FROM fields JOIN split USING (line_id)
