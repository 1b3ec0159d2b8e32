SELECT row_id, uf_text AS uf, municipio, marca_modelo, observacao FROM clean_lines
