SELECT meter_id, timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time,
    if(isnan(energy_import), NULL, energy_import) AS energy_import,
    if(isnan(energy_export), NULL, energy_export) AS energy_export
FROM hourly_readings
WHERE start_time BETWEEN '2025-04-08 10:20:00+00' AND '2025-04-09 10:20:00+00'
