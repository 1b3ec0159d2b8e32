SELECT dataset, marca_modelo, sum(quantidade_veiculos) AS vehicles,
       sum(vehicles) OVER (PARTITION BY dataset) AS dataset_vehicles
FROM clean_lines
WHERE has_text AND quantidade_veiculos > 0
GROUP BY dataset, marca_modelo
QUALIFY vehicles * 200 >= dataset_vehicles
