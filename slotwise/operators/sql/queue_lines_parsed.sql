-- Every line of `source_lines` (line_id, file_name, line) with its fields
-- and the first reject reason: too_wide, bad_time or epoch_day.
WITH tokens AS (
    SELECT line_id, file_name, line,
           '20' || substr(file_name, 1, 2) || '-' || substr(file_name, 3, 2) AS src_month,
           regexp_replace(line, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS body
    FROM source_lines
), fields AS (
    SELECT line_id, file_name, line, src_month,
           CASE WHEN body = '' THEN [] ELSE regexp_split_to_array(body, '[ \t\r\n\f\v]+') END AS t
    FROM tokens
), nulled AS (
    SELECT line_id, file_name, line, src_month, len(t) AS n_fields,
           list_transform(t, lambda x: CASE WHEN x IN ('-NA-', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A',
               'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
               THEN NULL ELSE x END) AS t
    FROM fields
), typed AS (
    SELECT line_id, file_name, line, src_month, n_fields,
           CASE WHEN regexp_full_match(t[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  OR regexp_full_match(lower(t[1]), '[+-]?(inf|infinity)') THEN TRY_CAST(t[1] AS DOUBLE) END AS epoch_s,
           t[2] AS queue,
           CASE WHEN regexp_full_match(t[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  OR regexp_full_match(lower(t[4]), '[+-]?(inf|infinity)') THEN TRY_CAST(t[4] AS DOUBLE) END AS cores_util,
           CASE WHEN regexp_full_match(t[7], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  OR regexp_full_match(lower(t[7]), '[+-]?(inf|infinity)') THEN TRY_CAST(t[7] AS DOUBLE) END AS cores_total
    FROM nulled
), judged AS (
    SELECT *,
           CASE WHEN epoch_s BETWEEN -9223372036 AND 9223372036
                THEN DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER) END AS date
    FROM typed
)
SELECT *,
       CASE WHEN n_fields = 0 THEN NULL
            WHEN n_fields > 9 THEN 'too_wide'
            WHEN date IS NULL THEN 'bad_time'
            WHEN date = DATE '1970-01-01' THEN 'epoch_day' END AS reason
FROM judged
