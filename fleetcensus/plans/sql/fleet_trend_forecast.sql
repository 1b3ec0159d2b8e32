WITH horizons AS (
    SELECT dataset, max(snapshot) + if(max(snapshot) % 100 = 12, 89, 1) AS forecast_month
    FROM fleet_snapshots
    GROUP BY dataset
),
points AS (
    SELECT *,
           (snapshot // 100 - forecast_month // 100) * 12
               + snapshot % 100 - forecast_month % 100 AS x
    FROM municipal_maturity JOIN horizons USING (dataset)
)
SELECT dataset, uf, municipio, count(*) AS points, regr_slope(total_veiculos, x) AS monthly_growth,
       forecast_month, regr_intercept(total_veiculos, x) AS forecast
FROM points
GROUP BY ALL
HAVING count(*) >= 3
