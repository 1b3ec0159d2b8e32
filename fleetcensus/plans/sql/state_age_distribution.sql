SELECT dataset, snapshot, uf,
       CASE WHEN idade_veiculo IS NULL THEN 'unknown'
            WHEN idade_veiculo < 5 THEN 'under_5'
            WHEN idade_veiculo < 10 THEN '5_to_9'
            WHEN idade_veiculo < 20 THEN '10_to_19'
            ELSE '20_plus' END AS age_band,
       coalesce(sum(quantidade_veiculos), 0) AS total_veiculos,
       total_veiculos / nullif(sum(total_veiculos) OVER (PARTITION BY dataset, snapshot, uf), 0)
           AS participacao_pct
FROM fleet_snapshots
WHERE uf IS NOT NULL
GROUP BY dataset, snapshot, uf, age_band
