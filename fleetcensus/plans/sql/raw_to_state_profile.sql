SELECT dataset, snapshot, uf, coalesce(sum(quantidade_veiculos), 0) AS total_veiculos,
       coalesce(sum(idade_veiculo * quantidade_veiculos), 0) / nullif(total_veiculos, 0)
           AS idade_media
FROM silver_snapshot_build
WHERE uf IS NOT NULL
GROUP BY dataset, snapshot, uf
