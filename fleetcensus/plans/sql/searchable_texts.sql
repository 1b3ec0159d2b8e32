-- DuckDB's \b knows only ASCII, so other letters and digits are searched as underscores.
SELECT DISTINCT marca_modelo,
       regexp_replace(regexp_replace(marca_modelo, '[^\x00-\x7f\PL]', '_', 'g'),
                      '[^\x00-\x7f\PN]', '_', 'g') AS searchable
FROM clean_lines
