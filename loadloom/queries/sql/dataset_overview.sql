SELECT 'minute_readings' AS dataset, count(*) AS total_rows,
    timezone('UTC', min(timestamp_utc)) AS first_time,
    timezone('UTC', max(timestamp_utc)) AS last_time, count(DISTINCT meter_id) AS meter_count
FROM minute_readings
UNION ALL
SELECT 'hourly_readings', count(*), timezone('UTC', min(start_time)),
    timezone('UTC', max(start_time)), count(DISTINCT meter_id)
FROM hourly_readings
