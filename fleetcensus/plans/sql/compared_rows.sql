-- For each snapshot that has a previous one: its own rows, and that one's under its key.
SELECT months.dataset, months.snapshot, months.previous_snapshot, uf, municipio, montadora, modelo,
       ano_fabricacao, stored.snapshot = months.snapshot AS is_later,
       if(is_later, coalesce(quantidade_veiculos, 0), 0) AS later,
       if(is_later, 0, coalesce(quantidade_veiculos, 0)) AS earlier
FROM previous_snapshot AS months
JOIN fleet_snapshots AS stored
    ON stored.dataset = months.dataset
   AND stored.snapshot IN (months.snapshot, months.previous_snapshot)
WHERE months.previous_snapshot IS NOT NULL
