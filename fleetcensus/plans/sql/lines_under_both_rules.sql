-- Each raw line with its maker under the rules in use and under the draft.
WITH draft AS (
    SELECT marca_modelo, arg_max_null(montadora_canonica, rule_order) AS new_maker
    FROM searchable_texts
    JOIN dim_montadoras_draft ON regexp_matches(searchable, '\b' || padrao_match || '\b')
    GROUP BY marca_modelo
)
SELECT clean_lines.*, in_use.montadora AS old_maker, new_maker
FROM clean_lines
LEFT JOIN (SELECT * FROM rule_matches WHERE wins) AS in_use USING (marca_modelo)
LEFT JOIN draft USING (marca_modelo)
