WITH cumulative AS (
    SELECT *,
           sum(quantidade_veiculos) OVER (PARTITION BY dataset, snapshot, uf ORDER BY idade_veiculo)
               / sum(quantidade_veiculos) OVER (PARTITION BY dataset, snapshot, uf) AS reached
    FROM fleet_snapshots
    WHERE uf IS NOT NULL AND idade_veiculo IS NOT NULL AND quantidade_veiculos > 0
)
SELECT dataset, snapshot, uf, sum(quantidade_veiculos) AS vehicles,
       min(idade_veiculo) FILTER (reached >= 0.25) AS age_p25,
       min(idade_veiculo) FILTER (reached >= 0.5) AS age_p50,
       min(idade_veiculo) FILTER (reached >= 0.9) AS age_p90
FROM cumulative
GROUP BY ALL
