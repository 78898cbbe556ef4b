-- Cluster-wide used and offered slots per ten-minute window of poll time,
-- a line written twice into one file counted once.
WITH samples AS ({queue_samples_once})
SELECT make_timestamp(CAST(floor(epoch_s / 600) * 600 * 1000000 AS BIGINT)) AS window_start,
       count(DISTINCT epoch_s) AS polls, sum(cores_util) AS used, sum(cores_total) AS offered,
       CASE WHEN sum(cores_total) IS NULL OR sum(cores_total) = 0 THEN NULL
            ELSE sum(cores_util) / sum(cores_total) END AS util
FROM samples
GROUP BY 1
