WITH debuts AS (
    SELECT dataset, montadora, modelo, min(snapshot) AS debut FROM fleet_snapshots GROUP BY ALL
)
SELECT dataset, snapshot, montadora, modelo, previous_snapshot,
       sum(later) AS frota_atual, sum(earlier) AS frota_anterior,
       sum(later) - sum(earlier) AS entrada_liquida,
       CASE WHEN NOT bool_or(is_later) THEN 'left'
            WHEN NOT bool_and(is_later) THEN 'stayed'
            WHEN min(debut) < snapshot THEN 'returned'
            ELSE 'new' END AS presence,
       row_number() OVER (
           PARTITION BY dataset, snapshot ORDER BY entrada_liquida DESC, montadora, modelo
       ) AS ranking
FROM compared_rows JOIN debuts USING (dataset, montadora, modelo)
GROUP BY dataset, snapshot, montadora, modelo, previous_snapshot
