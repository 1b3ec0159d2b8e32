SELECT now.dataset, now.snapshot, now.uf, now.total_veiculos, past.total_veiculos AS year_ago,
       (now.total_veiculos - year_ago) / nullif(year_ago, 0) AS growth
FROM state_profile AS now
LEFT JOIN state_profile AS past
    ON past.dataset = now.dataset AND past.uf = now.uf AND past.snapshot = now.snapshot - 100
