-- Each text with every rule that matches it.
SELECT marca_modelo, rule_order, montadora_canonica AS montadora,
       rule_order = max(rule_order) OVER (PARTITION BY marca_modelo) AS wins
FROM searchable_texts
JOIN dim_montadoras ON regexp_matches(searchable, '\b' || padrao_match || '\b')
