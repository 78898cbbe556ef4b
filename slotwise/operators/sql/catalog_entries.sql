-- Every catalog row with the flags that make a join on it ambiguous.
WITH counted AS (
    SELECT queuename, queuetotal, class_util,
           count(*) OVER (PARTITION BY queuename) AS n_same_name
    FROM queue_catalog
)
SELECT queuename, queuetotal, class_util, n_same_name,
       coalesce(queuename = queuetotal, false) AS is_main,
       EXISTS (SELECT 1 FROM queue_catalog m WHERE m.queuename = c.queuetotal) AS has_main,
       list_filter([
           CASE WHEN queuename IS NULL THEN 'null_name' END,
           CASE WHEN class_util IS NULL THEN 'null_class' END,
           CASE WHEN regexp_matches(queuename, '^[ \t\n\r\f\v]|[ \t\n\r\f\v]$') THEN 'padded_name' END,
           CASE WHEN n_same_name > 1 THEN 'repeated_name' END
       ], lambda x: x IS NOT NULL) AS flags
FROM counted c
