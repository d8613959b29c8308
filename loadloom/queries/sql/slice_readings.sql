SELECT meter_id, timezone('UTC', timestamp_utc) AS timestamp_utc,
    if(isnan(COLUMNS('power|phase')), NULL, COLUMNS('power|phase'))
FROM minute_readings
WHERE meter_id IN (SELECT meter_id FROM meters WHERE station_id = 'WX4100')
    AND timezone('UTC', timestamp_utc)::DATE = '2025-03-28'
