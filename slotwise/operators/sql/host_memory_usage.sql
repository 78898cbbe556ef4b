-- Per host and date: memory size and highest and mean memory in use, in GiB.
WITH host_rows AS (
    SELECT DISTINCT time, host, MEMTOT, MEMUSE FROM ({host_inventory_rows})
    WHERE regexp_full_match(time, '[0-9]+')
), sized AS (
    SELECT host, DATE '1970-01-01' + CAST(floor(CAST(time AS DOUBLE) / 86400) AS INTEGER) AS date,
           CASE WHEN regexp_full_match(MEMTOT, '([0-9]+\.?[0-9]*|\.[0-9]+)[KMGT]')
                THEN CAST(regexp_extract(MEMTOT, '^([0-9]+\.?[0-9]*|\.[0-9]+)', 1) AS DOUBLE)
                     * power(1024.0, strpos('MGT', right(MEMTOT, 1)) - 2) END AS tot,
           CASE WHEN regexp_full_match(MEMUSE, '([0-9]+\.?[0-9]*|\.[0-9]+)[KMGT]')
                THEN CAST(regexp_extract(MEMUSE, '^([0-9]+\.?[0-9]*|\.[0-9]+)', 1) AS DOUBLE)
                     * power(1024.0, strpos('MGT', right(MEMUSE, 1)) - 2) END AS use
    FROM host_rows
)
SELECT host, date, max(tot) AS mem_total_gib, max(use) AS mem_used_max_gib, avg(use) AS mem_used_mean_gib,
       count(*) AS polls
FROM sized GROUP BY host, date
