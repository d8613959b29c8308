SELECT meter_id, date_trunc('hour', timezone('UTC', timestamp_utc)) AS hour_start,
    count(*) AS reading_count,
    avg(if(isnan(COLUMNS('power|phase')), NULL, COLUMNS('power|phase')))
FROM minute_readings
WHERE timestamp_utc IS NOT NULL
GROUP BY meter_id, hour_start
