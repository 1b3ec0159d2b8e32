WITH makers AS (
    SELECT dataset, snapshot, count(*) AS makers, sum(participacao_pct ** 2) AS maker_index
    FROM maker_share
    GROUP BY ALL
)
SELECT dataset, snapshot, makers, maker_index, count(*) AS models,
       min(ranking_modelo) FILTER (participacao_pct >= 0.5) AS models_for_50_pct,
       min(ranking_modelo) FILTER (participacao_pct >= 0.8) AS models_for_80_pct
FROM model_pareto JOIN makers USING (dataset, snapshot)
GROUP BY ALL
