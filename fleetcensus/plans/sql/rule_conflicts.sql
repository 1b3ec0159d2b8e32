WITH conflicts AS (
    SELECT marca_modelo, list_sort(list_distinct(list(montadora))) AS makers,
           max(montadora) FILTER (wins) AS winner
    FROM rule_matches
    GROUP BY marca_modelo
    HAVING count(DISTINCT montadora) > 1
)
SELECT marca_modelo, makers, winner, count(*) AS row_count,
       coalesce(sum(quantidade_veiculos), 0) AS vehicles
FROM conflicts JOIN clean_lines USING (marca_modelo)
GROUP BY ALL
