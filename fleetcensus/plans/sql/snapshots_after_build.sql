-- The stored snapshots and the raw months that a build adds to them.
SELECT *, false AS added FROM fleet_snapshots
UNION ALL BY NAME
SELECT *, true AS added
FROM silver_snapshot_build ANTI JOIN previous_snapshot USING (dataset, snapshot)
