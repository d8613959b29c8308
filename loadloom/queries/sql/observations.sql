-- The weather readings that have a time; NaN counts as null.
SELECT observation_id, station_id, timezone('UTC', observed_at) AS observed_at,
    if(isnan(air_temperature), NULL, air_temperature) AS air_temperature
FROM weather_readings
WHERE observed_at IS NOT NULL
