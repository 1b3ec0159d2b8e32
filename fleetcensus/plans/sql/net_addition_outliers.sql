WITH rates AS (
    SELECT dataset, snapshot, uf, entrada_liquida / months_between AS monthly_rate,
           median(monthly_rate) OVER (PARTITION BY dataset, uf) AS median_rate
    FROM snapshot_delta JOIN previous_snapshot USING (dataset, snapshot)
    QUALIFY count(*) OVER (PARTITION BY dataset, uf) >= 5
)
SELECT *, median(abs(monthly_rate - median_rate)) OVER (PARTITION BY dataset, uf) AS spread,
       (monthly_rate - median_rate) / greatest(spread, 1) AS score
FROM rates
