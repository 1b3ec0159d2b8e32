SELECT dataset, snapshot, uf, municipio, coalesce(sum(quantidade_veiculos), 0) AS total_veiculos,
       coalesce(sum(idade_veiculo * quantidade_veiculos), 0) / nullif(total_veiculos, 0)
           AS idade_media
FROM fleet_snapshots
WHERE uf IS NOT NULL AND municipio IS NOT NULL
GROUP BY dataset, snapshot, uf, municipio
