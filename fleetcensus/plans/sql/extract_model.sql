-- Letters and digits beyond ASCII are fenced with ASCII word characters while the maker is
-- removed, so that DuckDB's \b sees no boundary beside them.
WITH removed AS (
    SELECT marca_modelo, montadora,
           replace(regexp_replace(
               regexp_replace(marca_modelo, '[^\x00-\x7f\PL]|[^\x00-\x7f\PN]',
                              '_fence_\0_fence_', 'g'),
               '\b' || regexp_escape(montadora) || '\b', '', 'g'
           ), '_fence_', '') AS rest
    FROM rule_matches
    WHERE wins AND montadora IS NOT NULL
)
SELECT row_id, montadora,
       trim(regexp_replace(rest, '[/\t-\r\x1c-\x1f\x{85}\pZ]+', ' ', 'g')) AS modelo
FROM clean_lines JOIN removed USING (marca_modelo)
