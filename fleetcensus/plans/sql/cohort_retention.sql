WITH totals AS (
    SELECT dataset, montadora, ano_fabricacao, snapshot,
           coalesce(sum(quantidade_veiculos), 0) AS vehicles
    FROM fleet_snapshots
    WHERE ano_fabricacao IS NOT NULL
    GROUP BY ALL
),
cohorts AS (
    SELECT dataset, montadora, ano_fabricacao, snapshot AS debut, vehicles AS base_vehicles
    FROM totals JOIN previous_snapshot AS months USING (dataset, snapshot)
    WHERE months.previous_snapshot IS NULL
)
SELECT dataset, montadora, ano_fabricacao, snapshot,
       (snapshot // 100 - debut // 100) * 12 + snapshot % 100 - debut % 100 AS months_elapsed,
       coalesce(vehicles, 0) AS total_veiculos, base_vehicles,
       total_veiculos / nullif(base_vehicles, 0) AS retention
FROM cohorts
JOIN previous_snapshot USING (dataset)
LEFT JOIN totals USING (dataset, montadora, ano_fabricacao, snapshot)
