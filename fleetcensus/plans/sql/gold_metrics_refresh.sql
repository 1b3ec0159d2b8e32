WITH gold AS (
    SELECT 'perfil_frota_uf' AS gold_table, * FROM state_profile
    UNION ALL BY NAME SELECT 'maturidade_municipal' AS gold_table, * FROM municipal_maturity
    UNION ALL BY NAME SELECT 'penetracao_montadoras' AS gold_table, * FROM maker_share
    UNION ALL BY NAME SELECT 'penetracao_modelos' AS gold_table, * FROM model_share
    UNION ALL BY NAME SELECT 'concentracao_modelos' AS gold_table, * FROM model_pareto
    UNION ALL BY NAME SELECT 'proxy_emplacamento' AS gold_table, * FROM snapshot_delta
)
SELECT dataset, snapshot, gold_table, uf, municipio, montadora, modelo, total_veiculos, idade_media,
       ranking_modelo, participacao_pct, frota_atual, frota_anterior, entrada_liquida
FROM gold JOIN previous_snapshot USING (dataset, snapshot)
WHERE is_current
