SELECT dataset, snapshot, uf, count(*) AS row_count,
       coalesce(sum(quantidade_veiculos), 0) AS total_veiculos,
       coalesce(sum(idade_veiculo * quantidade_veiculos), 0) / nullif(total_veiculos, 0)
           AS idade_media
FROM stream_silver_conform
WHERE uf IS NOT NULL
GROUP BY dataset, snapshot, uf
