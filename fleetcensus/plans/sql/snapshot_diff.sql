SELECT dataset, snapshot, uf, municipio, montadora, modelo, ano_fabricacao, previous_snapshot,
       CASE WHEN bool_and(is_later) THEN 'added'
            WHEN NOT bool_or(is_later) THEN 'removed'
            WHEN sum(later) != sum(earlier) THEN 'changed' END AS change_type,
       sum(later) AS frota_atual, sum(earlier) AS frota_anterior,
       sum(later) - sum(earlier) AS entrada_liquida
FROM compared_rows
GROUP BY ALL
HAVING change_type IS NOT NULL
