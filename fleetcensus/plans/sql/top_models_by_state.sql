SELECT dataset, snapshot, uf,
       row_number() OVER (PARTITION BY dataset, snapshot, uf ORDER BY total_veiculos DESC, modelo)
           AS ranking_modelo,
       modelo, total_veiculos,
       total_veiculos / nullif(sum(total_veiculos) OVER (PARTITION BY dataset, snapshot, uf), 0)
           AS participacao_pct
FROM (
    SELECT dataset, snapshot, uf, modelo, coalesce(sum(quantidade_veiculos), 0) AS total_veiculos
    FROM fleet_snapshots
    WHERE uf IS NOT NULL
    GROUP BY ALL
)
QUALIFY ranking_modelo <= 10
