WITH events AS (
    SELECT responses.dataset, fetched_at, if(resources IS NULL, NULL, fetched_at) AS listed_at
    FROM catalog_responses AS responses LEFT JOIN resource_lists USING (response_id)
    UNION ALL BY NAME
    SELECT dataset, landed_at FROM landed_files
    UNION ALL BY NAME (
        SELECT dataset, md5(content) AS landed
        FROM landed_files JOIN latest_resource USING (dataset, url)
        QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY landed_at DESC, file_id DESC) = 1
    )
    UNION ALL BY NAME (
        SELECT dataset, saved_at, regexp_replace(md5, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS taken
        FROM hash_ledger
        QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY saved_at DESC, run_id DESC) = 1
    )
    UNION ALL BY NAME
    SELECT dataset, snapshot FROM fleet_snapshots
)
SELECT dataset, max(fetched_at) AS last_polled, max(listed_at) AS last_listed,
       max(landed_at) AS last_landed, max(saved_at) AS last_run, max(snapshot) AS last_snapshot,
       max(landed) IS NOT NULL AND max(landed) IS DISTINCT FROM max(taken) AS waiting
FROM events
GROUP BY dataset
