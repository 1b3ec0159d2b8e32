WITH compared AS (
    SELECT uf_text,
           list_sort(array(
               SELECT DISTINCT uf_canonica FROM dim_uf
               WHERE uf_original = uf_text AND ativo AND uf_canonica IS NOT NULL
           )) AS old_codes,
           list_sort(array(
               SELECT DISTINCT uf_canonica FROM dim_uf_draft
               WHERE uf_original = uf_text AND ativo AND uf_canonica IS NOT NULL
           )) AS new_codes,
           count(*) AS row_count, coalesce(sum(quantidade_veiculos), 0) AS vehicles
    FROM clean_lines
    GROUP BY uf_text
)
SELECT * FROM compared WHERE old_codes != new_codes
