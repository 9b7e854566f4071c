WITH lines AS (
    SELECT file_name, unnest(regexp_extract_all(csv_text, '(?s)(?:"(?:[^"\\]|\\.)*"|[^"\n])+')[2:]) AS line
    FROM mirror_files
), records AS (
    SELECT file_name, list_transform(
        regexp_extract_all(line || ',', '(?s)("(?:[^"\\]|\\.)*"|[^,]*),', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '\"', '"'), field), '')
    ) AS fields
    FROM lines
)
SELECT file_name, fields[1] AS txn_id, fields[2] AS event_ts, fields[3] AS user_id, fields[4] AS card_id,
    fields[5] AS merchant, fields[6] AS category, TRY_CAST(fields[7] AS DOUBLE) AS amount,
    fields[8] AS currency, fields[9] AS status, fields[10] AS city, fields[11] AS country,
    TRY_CAST(fields[12] AS DOUBLE) AS lat, TRY_CAST(fields[13] AS DOUBLE) AS lon
FROM records
