-- uses: live_samples
SELECT meter_id, 'hourly' AS feed, timezone('UTC', start_time) AS sample_time,
    if(isnan(energy_import), NULL, energy_import) AS sample_power,
    if(isnan(end_measure_import - start_measure_import), NULL,
        end_measure_import - start_measure_import) / 3600 AS current1,
    current1 AS current2, current1 AS current3
FROM hourly_readings
WHERE start_time IS NOT NULL
UNION ALL
SELECT meter_id, 'live', reading_time, sample_power, current1, current2, current3 FROM live_samples
