WITH counts AS (
    SELECT dataset, snapshot, count(*) AS all_rows,
           count(coalesce(uf, municipio, marca_modelo, ano_fabricacao_veiculo_crv, qtd_veiculos,
                          observacao)) AS kept_rows,
           [if(count(uf) = 0, 'uf', NULL),
            if(count(municipio) = 0, 'municipio', NULL),
            if(count(marca_modelo) = 0, 'marca_modelo', NULL),
            if(count(ano_fabricacao_veiculo_crv) = 0, 'ano_fabricacao_veiculo_crv', NULL),
            if(count(qtd_veiculos) = 0, 'qtd_veiculos', NULL),
            if(count(observacao) = 0, 'observacao', NULL)] AS unfilled
    FROM fleet_bronze
    GROUP BY dataset, snapshot
)
SELECT dataset, snapshot, all_rows - kept_rows AS empty_rows, kept_rows,
       [name FOR name IN unfilled IF name IS NOT NULL] AS dropped_columns,
       list_count(unfilled[1:5]) = 0 AS complete
FROM counts
