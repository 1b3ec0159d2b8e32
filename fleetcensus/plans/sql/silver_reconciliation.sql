SELECT dataset, snapshot,
       CASE WHEN NOT complete THEN 'rejected_snapshot'
            WHEN NOT filled THEN 'empty_row'
            WHEN montadora IS NULL THEN 'unclassified'
            WHEN uf_text IN (SELECT uf_original FROM dim_uf WHERE ativo AND uf_canonica IS NOT NULL)
                THEN 'kept'
            ELSE 'kept_without_state' END AS outcome,
       count(*) AS row_count, coalesce(sum(quantidade_veiculos), 0) AS vehicles
FROM clean_lines
JOIN structure_cleanup USING (dataset, snapshot)
LEFT JOIN classify_by_pattern USING (row_id)
GROUP BY ALL
