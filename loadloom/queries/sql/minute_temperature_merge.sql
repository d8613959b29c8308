-- uses: observations
WITH observed AS (
    SELECT *, date_trunc('hour', observed_at) AS weather_hour FROM observations
), grid AS (
    SELECT station_id,
        unnest(generate_series(min(weather_hour), max(weather_hour), INTERVAL 1 HOUR))
            AS weather_hour
    FROM observed GROUP BY station_id
), hours AS (
    SELECT station_id, weather_hour, avg(air_temperature) AS air_temperature
    FROM grid LEFT JOIN observed USING (station_id, weather_hour) GROUP BY ALL
), located AS (
    SELECT meter_id, station_id, timezone('UTC', timestamp_utc) AS timestamp_utc,
        if(isnan(active_power_w), NULL, active_power_w) AS active_power_w
    FROM minute_readings LEFT JOIN meters USING (meter_id)
)
SELECT meter_id, timestamp_utc, active_power_w, weather_hour, air_temperature
FROM located r
ASOF LEFT JOIN hours w ON r.station_id = w.station_id AND timestamp_utc >= weather_hour
