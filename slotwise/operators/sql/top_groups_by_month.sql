-- The five busiest groups of each calendar month by mean daily use.
WITH monthly AS ({group_monthly_utilization}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY mean_used DESC, queuetotal ASC) AS rank
    FROM monthly WHERE mean_used IS NOT NULL
)
SELECT month, CAST(rank AS INTEGER) AS rank, queuetotal, mean_used, util
FROM ranked WHERE rank <= 5
