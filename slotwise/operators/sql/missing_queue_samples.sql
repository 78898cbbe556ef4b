-- Every queue beside every poll between its first and last sample.
WITH samples AS (SELECT * FROM ({queue_samples}) WHERE epoch_s >= 946684800),
polls AS (SELECT DISTINCT date, epoch_s FROM samples),
spans AS (SELECT queue, min(epoch_s) AS first, max(epoch_s) AS last FROM samples WHERE queue IS NOT NULL GROUP BY queue),
present AS (SELECT DISTINCT queue, epoch_s FROM samples WHERE queue IS NOT NULL)
SELECT date, queue, count(*) AS expected, count(*) - count(present.epoch_s) AS missing,
       (count(*) - count(present.epoch_s)) / count(*) AS missing_share
FROM polls JOIN spans ON polls.epoch_s BETWEEN first AND last
LEFT JOIN present USING (queue, epoch_s)
GROUP BY date, queue
