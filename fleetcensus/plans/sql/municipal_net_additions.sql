SELECT dataset, snapshot, uf, municipio, previous_snapshot,
       sum(later) AS frota_atual, sum(earlier) AS frota_anterior,
       sum(later) - sum(earlier) AS entrada_liquida
FROM compared_rows
WHERE uf IS NOT NULL AND municipio IS NOT NULL
GROUP BY ALL
HAVING bool_or(is_later)
