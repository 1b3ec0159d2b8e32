WITH counts AS (
    SELECT dataset, snapshot, uf, quantidade_veiculos AS stored FROM fleet_snapshots
    UNION ALL BY NAME
    SELECT dataset, snapshot, uf, quantidade_veiculos AS recounted FROM silver_snapshot_build
)
SELECT dataset, snapshot, uf, coalesce(sum(stored), 0) AS stored_vehicles,
       if(complete, coalesce(sum(recounted), 0), NULL) AS recounted_vehicles,
       recounted_vehicles - stored_vehicles AS difference,
       if(complete, 'compared', 'missing_columns') AS status
FROM counts
JOIN previous_snapshot USING (dataset, snapshot)
JOIN structure_cleanup USING (dataset, snapshot)
GROUP BY dataset, snapshot, uf, complete
