SELECT dataset, snapshot, modelo, total_veiculos, row_number() OVER ranked AS ranking_modelo,
       sum(total_veiculos) OVER ranked
           / nullif(sum(total_veiculos) OVER (PARTITION BY dataset, snapshot), 0)
           AS participacao_pct
FROM model_share
WINDOW ranked AS (PARTITION BY dataset, snapshot ORDER BY total_veiculos DESC, modelo)
