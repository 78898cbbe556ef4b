-- Per date and queue state: instances, slots offered and slots used.
WITH rows AS (
    SELECT * FROM ({host_inventory_rows})
    WHERE queue IS NOT NULL AND regexp_full_match(time, '[0-9]+')
)
SELECT DATE '1970-01-01' + CAST(floor(CAST(time AS DOUBLE) / 86400) AS INTEGER) AS date,
       coalesce(regexp_replace(drained, '\r$', ''), '') AS state,
       count(*) AS instances, sum(total) AS slots, sum(used) AS used
FROM rows
GROUP BY 1, 2
