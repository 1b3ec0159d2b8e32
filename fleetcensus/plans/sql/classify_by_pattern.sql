SELECT row_id, marca_modelo, rule_order, montadora
FROM clean_lines JOIN rule_matches USING (marca_modelo)
WHERE wins AND montadora IS NOT NULL
