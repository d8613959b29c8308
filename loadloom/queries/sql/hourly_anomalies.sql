-- uses: hourly_loads
WITH expected AS (
    SELECT meter_id, unnest(range(
        date_trunc('hour', min(start_time)), max(start_time) + INTERVAL 1 HOUR, INTERVAL 1 HOUR
    )) AS start_time
    FROM hourly_loads GROUP BY meter_id
)
SELECT meter_id, timezone('UTC', start_time) AS start_time,
    if(isnan(energy_import), NULL, energy_import) AS energy_import,
    if(energy_import < 0, 'negative_value', 'null_value') AS anomaly_type,
    'high' AS anomaly_severity
FROM hourly_readings
WHERE energy_import IS NULL OR isnan(energy_import) OR energy_import < 0
UNION ALL
SELECT meter_id, start_time, NULL, 'missing_hour', 'medium'
FROM expected ANTI JOIN hourly_loads USING (meter_id, start_time)
