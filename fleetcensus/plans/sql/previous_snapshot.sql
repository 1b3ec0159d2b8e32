SELECT dataset, snapshot, lag(snapshot) OVER history AS previous_snapshot,
       (snapshot // 100 - lag(snapshot) OVER history // 100) * 12
           + snapshot % 100 - lag(snapshot) OVER history % 100 AS months_between,
       count(*) AS row_count, lead(snapshot) OVER history IS NULL AS is_current
FROM fleet_snapshots
GROUP BY dataset, snapshot
WINDOW history AS (PARTITION BY dataset ORDER BY snapshot)
