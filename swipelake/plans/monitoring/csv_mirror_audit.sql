WITH batches AS (
    SELECT TRY_CAST(regexp_extract(file_name, '_(\d+)\.csv\z', 1) AS BIGINT) AS batch_id,
        count(*) AS files, count(DISTINCT csv_text) AS contents,
        last(file_name ORDER BY modified_at, file_name) AS newest_file
    FROM mirror_archive
    GROUP BY ALL
)
SELECT *, coalesce(batch_id - lag(batch_id) OVER (ORDER BY batch_id) - 1, 0) AS missing_before
FROM batches
QUALIFY files > 1 OR missing_before > 0 OR batch_id IS NULL
