-- Per date and queue: slots on disabled, unreachable or failed instances against all slots.
WITH rows AS (
    SELECT *, regexp_replace(coalesce(drained, ''), '\r$', '') AS state
    FROM ({host_inventory_rows})
    WHERE queue IS NOT NULL AND regexp_full_match(time, '[0-9]+')
), daily AS (
    SELECT DATE '1970-01-01' + CAST(floor(CAST(time AS DOUBLE) / 86400) AS INTEGER) AS date, queue,
           coalesce(sum(CASE WHEN regexp_matches(state, '[duE]') THEN total END), 0) AS lost_slot_polls,
           coalesce(sum(total), 0) AS all_slot_polls
    FROM rows GROUP BY 1, 2
)
SELECT date, queue, lost_slot_polls, all_slot_polls,
       CASE WHEN all_slot_polls = 0 THEN NULL ELSE lost_slot_polls / all_slot_polls END AS lost_share
FROM daily
