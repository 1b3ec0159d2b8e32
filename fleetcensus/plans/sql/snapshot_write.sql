WITH held AS (
    SELECT dataset, snapshot, added, count(*) AS row_count, sum(quantidade_veiculos) AS vehicles
    FROM snapshots_after_build
    GROUP BY ALL
)
SELECT dataset, snapshot,
       CASE WHEN complete IS NULL THEN 'kept'
            WHEN NOT added THEN 'refused'
            WHEN NOT complete THEN 'missing_columns'
            WHEN added THEN 'written'
            ELSE 'no_rows' END AS status,
       coalesce(row_count, 0) AS row_count, coalesce(vehicles, 0) AS total_veiculos
FROM held FULL JOIN structure_cleanup USING (dataset, snapshot)
