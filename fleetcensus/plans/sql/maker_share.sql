SELECT dataset, snapshot, montadora, coalesce(sum(quantidade_veiculos), 0) AS total_veiculos,
       total_veiculos / nullif(sum(total_veiculos) OVER (PARTITION BY dataset, snapshot), 0)
           AS participacao_pct
FROM fleet_snapshots
GROUP BY dataset, snapshot, montadora
