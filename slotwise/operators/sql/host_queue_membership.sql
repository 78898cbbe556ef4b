-- Which queues each host carried, from when to when, from the inventory rows.
SELECT host, queue, min(CAST(time AS BIGINT)) AS first_t, max(CAST(time AS BIGINT)) AS last_t, count(*) AS polls,
       max(used) AS max_used,
       count(*) FILTER (WHERE drained IS NOT NULL AND regexp_replace(drained, '\r$', '') <> '') AS drained_polls
FROM ({host_inventory_rows})
WHERE host IS NOT NULL AND queue IS NOT NULL AND regexp_full_match(time, '[0-9]+')
GROUP BY host, queue
