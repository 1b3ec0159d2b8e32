WITH standings AS (
    SELECT dataset, snapshot, montadora, participacao_pct,
           row_number() OVER (
               PARTITION BY dataset, snapshot ORDER BY total_veiculos DESC, montadora
           ) AS ranking
    FROM maker_share
)
SELECT now.*,
       CASE WHEN past.ranking IS NOT NULL THEN past.participacao_pct
            WHEN months.previous_snapshot IS NOT NULL THEN 0 END AS previous_share,
       past.ranking AS previous_ranking, now.participacao_pct - previous_share AS share_change
FROM standings AS now
JOIN previous_snapshot AS months USING (dataset, snapshot)
LEFT JOIN standings AS past
    ON past.dataset = now.dataset
   AND past.snapshot = months.previous_snapshot
   AND past.montadora = now.montadora
