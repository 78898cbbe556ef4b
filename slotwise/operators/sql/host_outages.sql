-- Runs of consecutive down polls per host across all files.
WITH polls AS (
    SELECT hostname, t, bool_or(down) AS down FROM ({host_poll_lines}) WHERE t IS NOT NULL GROUP BY hostname, t
), marked AS (
    SELECT *,
           sum(CASE WHEN down THEN 0 ELSE 1 END) OVER (PARTITION BY hostname ORDER BY t
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ups_before,
           min(CASE WHEN NOT down THEN t END) OVER (PARTITION BY hostname ORDER BY t
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_up
    FROM polls
)
SELECT hostname, min(t) AS start_t, max(t) AS end_t, count(*) AS polls, min(next_up) AS next_up_t
FROM marked WHERE down
GROUP BY hostname, ups_before
