WITH last_hashes AS (
    SELECT dataset, regexp_replace(md5, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS stored
    FROM hash_ledger
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY saved_at DESC, run_id DESC) = 1
),
sequenced AS (
    SELECT file_id, dataset, md5(content) AS md5,
           coalesce(lag(md5(content)) OVER history, stored) AS previous_md5
    FROM landed_files LEFT JOIN last_hashes USING (dataset)
    WINDOW history AS (PARTITION BY dataset ORDER BY landed_at, file_id)
)
SELECT *, md5 IS DISTINCT FROM previous_md5 AS changed FROM sequenced
