-- uses: observations
SELECT r.meter_id, timezone('UTC', r.start_time) AS start_time,
    date_trunc('hour', timezone('UTC', r.start_time)) AS hour_start,
    if(isnan(energy_import), NULL, energy_import) AS energy_import,
    if(isnan(energy_export), NULL, energy_export) AS energy_export,
    observation_id, air_temperature
FROM hourly_readings r
LEFT JOIN meters m USING (meter_id)
LEFT JOIN observations w ON w.station_id = m.station_id
    AND observed_at = date_trunc('hour', timezone('UTC', r.start_time))
