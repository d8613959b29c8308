-- uses: hourly_anomalies
SELECT anomaly_type,
    row_number() OVER (kind ORDER BY start_time, meter_id, energy_import) - 1 AS timeline_position,
    meter_id, start_time, energy_import, count(*) OVER kind AS type_total
FROM hourly_anomalies
WHERE start_time IS NOT NULL
WINDOW kind AS (PARTITION BY anomaly_type)
