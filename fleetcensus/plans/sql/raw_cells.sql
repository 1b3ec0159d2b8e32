-- Every distinct raw cell with its standardised text and, if it is one, its number.
WITH cells AS (
    SELECT DISTINCT coalesce(cell, 'NAN') AS raw
    FROM (
        SELECT unnest([uf, municipio, marca_modelo, ano_fabricacao_veiculo_crv, qtd_veiculos,
                       observacao]) AS cell
        FROM fleet_bronze
    )
),
characters AS (
    SELECT raw, unnest(chars) AS char, generate_subscripts(chars, 1) AS position
    FROM (
        SELECT raw,
               string_split(upper(replace(regexp_replace(
                   raw, '^[\t-\r\x1c-\x1f\x{85}\pZ]+|[\t-\r\x1c-\x1f\x{85}\pZ]+$', '', 'g'
               ), 'ß', 'SS')), '') AS chars
        FROM cells
    )
),
folds AS (
    SELECT chr(point) AS char,
           coalesce(array_to_string([chr(kept) FOR kept IN points], ''), '') AS folded
    FROM (VALUES $folds) AS listed(point, points)
),
texts AS (
    SELECT raw, string_agg(coalesce(folded, char), '' ORDER BY position) AS text
    FROM characters LEFT JOIN folds USING (char)
    GROUP BY raw
)
SELECT raw, text,
       CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(text AS DOUBLE))
            THEN try_cast(text AS DOUBLE) END AS number
FROM texts
