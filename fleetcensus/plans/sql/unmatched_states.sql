SELECT uf_text,
       CASE WHEN uf_text IN (SELECT uf_original FROM dim_uf WHERE ativo) THEN 'no_code'
            WHEN uf_text IN (SELECT uf_original FROM dim_uf) THEN 'inactive'
            ELSE 'unknown' END AS reason,
       count(*) AS row_count, coalesce(sum(quantidade_veiculos), 0) AS vehicles
FROM clean_lines ANTI JOIN dim_uf ON uf_original = uf_text AND ativo AND uf_canonica IS NOT NULL
GROUP BY ALL
