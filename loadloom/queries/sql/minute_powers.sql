-- The minute readings that have a time; NaN counts as null.
SELECT meter_id, timezone('UTC', timestamp_utc) AS timestamp_utc,
    if(isnan(active_power_w), NULL, active_power_w) AS active_power_w,
    if(isnan(reactive_power_var), NULL, reactive_power_var) AS reactive_power_var,
    timezone('UTC', timestamp_utc)::DATE AS reading_date,
    hour(timezone('UTC', timestamp_utc))::INT AS hour_of_day,
    if(isodow(reading_date) > 5, 'Weekend', 'Weekday') AS day_type
FROM minute_readings
WHERE timestamp_utc IS NOT NULL
