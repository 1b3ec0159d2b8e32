SELECT silver.* EXCLUDE (row_id)
FROM stream_silver_conform AS silver JOIN structure_cleanup USING (dataset, snapshot)
WHERE complete
