SELECT response_id, position, dataset, resource ->> '$.url' AS url,
       resource ->> '$.format' AS format, resource ->> '$.created' AS created,
       resource ->> '$.name' AS name, coalesce(url != '' AND format != '', false) AS usable
FROM (
    SELECT *, unnest(resources) AS resource, generate_subscripts(resources, 1)::INT - 1 AS position
    FROM resource_lists
)
