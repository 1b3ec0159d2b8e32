SELECT dataset, snapshot,
       ['municipality', 'state', 'total'][1 + grouping(uf) + grouping(municipio)] AS level,
       uf, municipio, coalesce(sum(quantidade_veiculos), 0) AS total_veiculos,
       coalesce(sum(quantidade_veiculos) FILTER (idade_veiculo IS NOT NULL), 0)
           AS known_age_vehicles,
       coalesce(sum(idade_veiculo * quantidade_veiculos), 0) / nullif(total_veiculos, 0)
           AS idade_media,
       coalesce(sum(idade_veiculo * quantidade_veiculos), 0) / nullif(known_age_vehicles, 0)
           AS known_age_mean
FROM fleet_snapshots
GROUP BY dataset, snapshot, ROLLUP (uf, municipio)
