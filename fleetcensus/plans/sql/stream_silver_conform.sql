SELECT row_id, dataset, snapshot, uf, municipio, montadora, modelo, ano_fabricacao,
       quantidade_veiculos, idade_veiculo
FROM clean_lines
JOIN conform_dimension USING (row_id)
JOIN extract_model USING (row_id)
WHERE filled
