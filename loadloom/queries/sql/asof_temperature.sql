-- uses: observations
WITH latest AS (
    FROM observations
    QUALIFY observation_id = max(observation_id) OVER (PARTITION BY station_id, observed_at)
), located AS (
    SELECT meter_id, station_id, timezone('UTC', start_time) AS start_time,
        if(isnan(energy_import), NULL, energy_import) AS energy_import
    FROM hourly_readings LEFT JOIN meters USING (meter_id)
)
SELECT meter_id, start_time, energy_import, observed_at, air_temperature
FROM located r
ASOF LEFT JOIN latest w ON r.station_id = w.station_id AND start_time >= observed_at
