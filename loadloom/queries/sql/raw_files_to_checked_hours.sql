-- uses: minute_file_lines, observations
WITH latest AS (
    FROM observations
    QUALIFY observation_id = max(observation_id) OVER (PARTITION BY station_id, observed_at)
), located AS (
    SELECT meter_id, station_id, timestamp_utc, numbers[list_position(header, 'a')] AS power,
        numbers[list_position(header, 'rssi')] AS signal
    FROM minute_file_lines LEFT JOIN meters USING (meter_id)
    WHERE meter_id IS NOT NULL AND timestamp_utc IS NOT NULL
), means AS (
    SELECT meter_id, date_trunc('hour', timestamp_utc) AS hour_start, count(*) AS reading_count,
        avg(power) AS load_w, avg(signal) AS signal_dbm, avg(w.air_temperature) AS air_temperature
    FROM located r
    ASOF LEFT JOIN latest w ON r.station_id = w.station_id AND timestamp_utc >= observed_at
    GROUP BY ALL
), grid AS (
    SELECT meter_id,
        unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM means GROUP BY meter_id
)
SELECT meter_id, hour_start, coalesce(reading_count, 0) AS reading_count, load_w, signal_dbm,
    air_temperature,
    CASE WHEN means.reading_count IS NULL THEN 'missing_hour' WHEN load_w IS NULL THEN 'null_value'
        WHEN round(load_w, 9) < 0 THEN 'negative_value' ELSE 'none' END AS anomaly_type
FROM grid LEFT JOIN means USING (meter_id, hour_start)
