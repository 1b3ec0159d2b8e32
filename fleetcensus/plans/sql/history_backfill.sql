WITH states AS (
    SELECT dataset, snapshot, uf, added, coalesce(sum(quantidade_veiculos), 0) AS total_veiculos,
           coalesce(sum(idade_veiculo * quantidade_veiculos), 0) / nullif(total_veiculos, 0)
               AS idade_media
    FROM snapshots_after_build
    GROUP BY dataset, snapshot, uf, added
),
months AS (
    SELECT *, lag(snapshot) OVER (PARTITION BY dataset ORDER BY snapshot) AS previous_snapshot
    FROM (SELECT DISTINCT dataset, snapshot FROM states)
)
SELECT now.* EXCLUDE (added), previous_snapshot,
       if(previous_snapshot IS NULL, NULL, coalesce(past.total_veiculos, 0)) AS frota_anterior,
       now.total_veiculos - frota_anterior AS entrada_liquida
FROM states AS now
JOIN months USING (dataset, snapshot)
LEFT JOIN states AS past
    ON past.dataset = now.dataset AND past.snapshot = previous_snapshot AND past.uf = now.uf
WHERE now.added AND now.uf IS NOT NULL
