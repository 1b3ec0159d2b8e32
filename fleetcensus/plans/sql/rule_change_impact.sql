SELECT old_maker, new_maker, count(*) AS row_count,
       coalesce(sum(quantidade_veiculos), 0) AS vehicles,
       count(DISTINCT marca_modelo) AS texts, min(marca_modelo) AS example
FROM lines_under_both_rules
WHERE old_maker IS DISTINCT FROM new_maker
GROUP BY ALL
