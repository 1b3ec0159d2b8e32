SELECT row_id, uf_text, uf_original IS NOT NULL AS matched, uf_canonica AS uf
FROM clean_lines LEFT JOIN dim_uf ON uf_original = uf_text AND ativo
