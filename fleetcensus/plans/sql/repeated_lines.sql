SELECT min(row_id) AS first_row_id, dataset, snapshot, count(*) AS copies,
       coalesce((count(*) - 1) * quantidade_veiculos, 0) AS excess_vehicles
FROM clean_lines
WHERE filled
GROUP BY dataset, snapshot, uf_text, municipio, marca_modelo, ano_fabricacao, quantidade_veiculos
HAVING count(*) > 1
