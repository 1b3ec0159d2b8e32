WITH latest AS (
    SELECT dataset, response_id
    FROM catalog_responses
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY fetched_at DESC, response_id DESC) = 1
),
newest AS (
    SELECT *
    FROM catalog_resources
    WHERE usable
    QUALIFY row_number() OVER (
        PARTITION BY response_id ORDER BY coalesce(created, '') DESC, position
    ) = 1
)
SELECT dataset, response_id,
       CASE WHEN resources IS NULL THEN 'catalog_error'
            WHEN url IS NULL THEN 'no_resource'
            ELSE 'chosen' END AS status,
       position, url, format, created,
       CASE WHEN regexp_matches(name, '[^.]') THEN translate(lower(name), ' /\', '___')
            WHEN url IS NOT NULL THEN dataset END AS bronze_name
FROM latest
LEFT JOIN resource_lists USING (dataset, response_id)
LEFT JOIN newest USING (dataset, response_id)
