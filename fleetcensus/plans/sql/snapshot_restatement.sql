SELECT dataset, snapshot, bool_or(old_maker IS DISTINCT FROM new_maker) AS restated,
       count(*) FILTER (old_maker IS NULL) AS gained_rows,
       count(*) FILTER (new_maker IS NULL) AS lost_rows,
       count(*) FILTER (old_maker != new_maker) AS moved_rows,
       count(old_maker) AS old_rows, count(new_maker) AS new_rows,
       coalesce(sum(quantidade_veiculos) FILTER (old_maker IS NOT NULL), 0) AS old_vehicles,
       coalesce(sum(quantidade_veiculos) FILTER (new_maker IS NOT NULL), 0) AS new_vehicles
FROM lines_under_both_rules JOIN structure_cleanup USING (dataset, snapshot)
WHERE complete AND filled AND coalesce(old_maker, new_maker) IS NOT NULL
GROUP BY dataset, snapshot
