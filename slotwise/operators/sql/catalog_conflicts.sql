-- Queue names listed more than once in the catalog, with their groups and classes.
SELECT queuename, count(*) AS n_rows,
       list_sort(list_distinct(list(queuetotal) FILTER (WHERE queuetotal IS NOT NULL))) AS groups,
       list_sort(list_distinct(list(class_util) FILTER (WHERE class_util IS NOT NULL))) AS classes,
       bool_or(class_util IS NULL) AS has_null_class,
       count(DISTINCT (coalesce(queuetotal, chr(0)), coalesce(class_util, chr(0)))) = 1 AS exact_copies
FROM queue_catalog
GROUP BY queuename
HAVING count(*) >= 2
