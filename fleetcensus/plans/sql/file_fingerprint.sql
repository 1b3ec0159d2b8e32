SELECT file_id, dataset, octet_length(content) AS size_bytes, md5(content) AS md5,
       count(*) OVER (PARTITION BY md5(content)) AS copies,
       first_value(file_id) OVER (PARTITION BY md5(content) ORDER BY landed_at, file_id)
           AS first_file_id
FROM landed_files
