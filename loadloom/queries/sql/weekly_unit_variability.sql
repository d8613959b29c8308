-- uses: catalog_scan, energy_points
SELECT catalog_id, line_no, unit_id, unit_name, api_endpoint,
    if(min(energy) = max(energy), 0, stddev_pop(energy)) AS std_dev, avg(energy) AS mean_energy,
    std_dev / nullif(mean_energy, 0) AS coeff_var
FROM catalog_scan JOIN energy_points USING (series_url)
WHERE energy IS NOT NULL AND start_local >= '2025-03-31' AND start_local < '2025-04-07'
GROUP BY catalog_id, line_no, unit_id, unit_name, api_endpoint
