SELECT dataset, to_timestamp(floor(epoch(loaded_at) / 3600) * 3600) AS hour_start,
       count(*) AS row_count,
       count(*) FILTER (
           epoch(loaded_at)
               >= epoch(make_date(snapshot // 100, snapshot % 100, 1) + INTERVAL 2 MONTH)
       ) AS late_rows,
       count(*) FILTER (has_year AND ano_fabricacao IS NULL) AS bad_years,
       count(*) FILTER (has_count AND quantidade_veiculos IS NULL) AS bad_counts
FROM clean_lines
GROUP BY ALL
