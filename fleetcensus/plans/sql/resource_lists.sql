-- The list of resources of each successful catalogue response.
SELECT response_id, dataset, json_extract(document, '$.result.resources[*]') AS resources
FROM (SELECT *, try_cast(body AS JSON) AS document FROM catalog_responses)
WHERE json_extract(document, '$.success') = 'true'
  AND json_type(document, '$.result.resources') = 'ARRAY'
