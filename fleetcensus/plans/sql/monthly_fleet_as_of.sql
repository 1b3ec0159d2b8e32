WITH report_months AS (
    SELECT dataset,
           unnest(generate_series(min(snapshot), (SELECT max(snapshot) FROM fleet_snapshots)))::INT
               AS report_month
    FROM fleet_snapshots
    GROUP BY dataset
),
in_force AS (
    SELECT dataset, report_month, max(snapshot) AS snapshot
    FROM report_months JOIN previous_snapshot USING (dataset)
    WHERE snapshot <= report_month AND report_month % 100 BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT dataset, report_month, uf, snapshot,
       (report_month // 100 - snapshot // 100) * 12 + report_month % 100 - snapshot % 100
           AS months_stale,
       total_veiculos
FROM in_force JOIN state_profile USING (dataset, snapshot)
