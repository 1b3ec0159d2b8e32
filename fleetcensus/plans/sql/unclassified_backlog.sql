SELECT marca_modelo, count(*) AS row_count, coalesce(sum(quantidade_veiculos), 0) AS vehicles,
       min(snapshot) AS first_snapshot, max(snapshot) AS last_snapshot,
       row_number() OVER (ORDER BY vehicles DESC, marca_modelo) AS priority
FROM clean_lines ANTI JOIN classify_by_pattern USING (row_id)
WHERE has_text
GROUP BY marca_modelo
