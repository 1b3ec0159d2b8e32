SELECT rule_order, padrao_match, montadora_canonica, count(row_id) AS matched_rows,
       count(DISTINCT marca_modelo) AS matched_texts, count(*) FILTER (wins) AS won_rows,
       coalesce(sum(quantidade_veiculos) FILTER (wins), 0) AS won_vehicles,
       CASE WHEN matched_rows = 0 THEN 'unused'
            WHEN won_rows = 0 THEN 'shadowed'
            ELSE 'effective' END AS status
FROM dim_montadoras
LEFT JOIN rule_matches USING (rule_order)
LEFT JOIN clean_lines USING (marca_modelo)
GROUP BY rule_order, padrao_match, montadora_canonica
