-- uses: hourly_loads
SELECT meter_id, max(start_time) AS as_of, median(energy_import) AS base_threshold
FROM hourly_loads
GROUP BY meter_id
