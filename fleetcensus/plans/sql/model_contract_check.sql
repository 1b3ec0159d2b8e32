SELECT dataset, snapshot, montadora, modelo, count(*) AS row_count,
       coalesce(sum(quantidade_veiculos), 0) AS total_veiculos
FROM fleet_snapshots
WHERE contains(modelo, montadora)
GROUP BY ALL
