WITH pairs AS (
    SELECT dataset, coalesce(max(previous_snapshot), max(snapshot)) AS chosen,
           nullif(min(snapshot), chosen) AS baseline_snapshot
    FROM previous_snapshot
    GROUP BY dataset
),
states AS (
    SELECT dataset, snapshot, uf, total_veiculos FROM state_profile
),
gold AS (
    SELECT 'perfil_frota_uf' AS gold_table, * FROM state_profile
    UNION ALL BY NAME SELECT 'maturidade_municipal' AS gold_table, * FROM municipal_maturity
    UNION ALL BY NAME SELECT 'penetracao_montadoras' AS gold_table, * FROM maker_share
    UNION ALL BY NAME SELECT 'penetracao_modelos' AS gold_table, * FROM model_share
    UNION ALL BY NAME SELECT 'concentracao_modelos' AS gold_table, * FROM model_pareto
    UNION ALL BY NAME
    SELECT 'proxy_emplacamento' AS gold_table, own.dataset, own.snapshot, own.uf,
           own.total_veiculos AS frota_atual, coalesce(base.total_veiculos, 0) AS frota_anterior,
           frota_atual - frota_anterior AS entrada_liquida
    FROM states AS own
    JOIN pairs ON pairs.dataset = own.dataset AND baseline_snapshot IS NOT NULL
    LEFT JOIN states AS base
        ON base.dataset = own.dataset AND base.snapshot = baseline_snapshot AND base.uf = own.uf
)
SELECT dataset, snapshot, baseline_snapshot, gold_table, uf, municipio, montadora, modelo,
       total_veiculos, idade_media, ranking_modelo, participacao_pct, frota_atual, frota_anterior,
       entrada_liquida
FROM gold JOIN pairs USING (dataset)
WHERE snapshot = chosen
