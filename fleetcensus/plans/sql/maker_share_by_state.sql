WITH cells AS (
    SELECT dataset, snapshot, uf, montadora, coalesce(sum(quantidade_veiculos), 0) AS vehicles
    FROM fleet_snapshots
    GROUP BY ALL
)
SELECT dataset, snapshot, uf, montadora, vehicles AS total_veiculos,
       vehicles / nullif(state.total_veiculos, 0) AS state_share,
       participacao_pct AS overall_share, state_share / nullif(overall_share, 0) AS strength
FROM cells
JOIN state_profile AS state USING (dataset, snapshot, uf)
JOIN maker_share USING (dataset, snapshot, montadora)
