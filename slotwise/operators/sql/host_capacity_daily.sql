-- Per date: hosts reporting, hosts down at some poll, polls, and cores offered per poll.
WITH polls AS (
    SELECT *, DATE '1970-01-01' + CAST(floor(t / 86400) AS INTEGER) AS date
    FROM ({host_poll_lines}) WHERE t >= 946684800
)
SELECT date, count(DISTINCT hostname) AS hosts,
       count(DISTINCT CASE WHEN down THEN hostname END) AS hosts_down,
       count(DISTINCT t) AS polls,
       coalesce(sum(CASE WHEN NOT down THEN ncpu END), 0) / count(DISTINCT t) AS mean_cores
FROM polls
GROUP BY date
