-- uses: hourly_loads
SELECT meter_id, hour(start_time)::INT AS hour_of_day, count(energy_import) AS load_count,
    avg(energy_import) AS avg_import, max(energy_import) AS max_import
FROM hourly_loads
GROUP BY ALL
