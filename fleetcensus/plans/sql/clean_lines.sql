-- Raw lines with standardised texts and parsed numbers.
SELECT row_id, dataset, snapshot, loaded_at,
       state.text AS uf_text, town.text AS municipio, make.text AS marca_modelo,
       remark.text AS observacao, built.number AS ano_fabricacao,
       counted.number AS quantidade_veiculos, snapshot // 100 - built.number AS idade_veiculo,
       line.marca_modelo IS NOT NULL AS has_text,
       ano_fabricacao_veiculo_crv IS NOT NULL AS has_year,
       qtd_veiculos IS NOT NULL AS has_count,
       coalesce(line.uf, line.municipio, line.marca_modelo, ano_fabricacao_veiculo_crv,
                qtd_veiculos, line.observacao) IS NOT NULL AS filled
FROM fleet_bronze AS line
JOIN raw_cells AS state ON state.raw = coalesce(line.uf, 'NAN')
JOIN raw_cells AS town ON town.raw = coalesce(line.municipio, 'NAN')
JOIN raw_cells AS make ON make.raw = coalesce(line.marca_modelo, 'NAN')
JOIN raw_cells AS remark ON remark.raw = coalesce(line.observacao, 'NAN')
JOIN raw_cells AS built ON built.raw = coalesce(line.ano_fabricacao_veiculo_crv, 'NAN')
JOIN raw_cells AS counted ON counted.raw = coalesce(line.qtd_veiculos, 'NAN')
