-- The hourly records that have a start; NaN counts as null.
SELECT meter_id, timezone('UTC', start_time) AS start_time,
    if(isnan(energy_import), NULL, energy_import) AS energy_import
FROM hourly_readings
WHERE start_time IS NOT NULL
