SELECT dimension, uf_original, count(*) AS active_rows,
       count(DISTINCT uf_canonica) AS distinct_codes
FROM (
    SELECT 'dim_uf' AS dimension, * FROM dim_uf
    UNION ALL
    SELECT 'dim_uf_draft', * FROM dim_uf_draft
)
WHERE ativo
GROUP BY dimension, uf_original
HAVING count(*) > 1
