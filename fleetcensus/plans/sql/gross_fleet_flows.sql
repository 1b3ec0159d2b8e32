WITH cohorts AS (
    SELECT dataset, snapshot, uf, previous_snapshot, montadora, modelo, ano_fabricacao,
           sum(later) - sum(earlier) AS change, bool_or(is_later) AS is_later
    FROM compared_rows
    WHERE uf IS NOT NULL
    GROUP BY ALL
)
SELECT dataset, snapshot, uf, previous_snapshot, sum(greatest(change, 0)) AS inflow,
       sum(if(ano_fabricacao >= snapshot // 100 - 1, greatest(change, 0), 0)) AS recent_inflow,
       sum(greatest(-change, 0)) AS outflow
FROM cohorts
GROUP BY dataset, snapshot, uf, previous_snapshot
HAVING bool_or(is_later)
