SELECT dataset, snapshot, count(*) AS row_count,
       count(*) FILTER (uf IS NULL) AS unknown_state,
       count(*) FILTER (municipio IS NULL OR municipio = 'NAN') AS unknown_municipality,
       count(*) FILTER (modelo = '') AS empty_model,
       count(*) FILTER (idade_veiculo IS NULL) AS unknown_age,
       count(*) FILTER (idade_veiculo < 0) AS negative_age,
       count(*) FILTER (quantidade_veiculos IS NULL) AS unknown_count,
       count(*) FILTER (quantidade_veiculos <= 0 OR quantidade_veiculos % 1 != 0) AS odd_count,
       count(*) - count(DISTINCT (uf, municipio, montadora, modelo, ano_fabricacao,
                                  quantidade_veiculos, idade_veiculo)) AS repeated_rows
FROM fleet_snapshots
GROUP BY ALL
