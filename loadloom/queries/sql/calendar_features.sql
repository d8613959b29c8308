SELECT meter_id, t AS timestamp_utc, t::DATE AS reading_date, month(t)::INT AS month_of_year,
    day(t)::INT AS day_of_month, hour(t)::INT AS hour_of_day, minute(t)::INT AS minute_of_hour,
    (isodow(t) - 1)::INT AS weekday_index, dayname(t) AS weekday_name,
    strftime(t, '%H:%M') AS hour_minute, (60 * hour(t) + minute(t))::INT AS minutes_since_midnight,
    isodow(t) > 5 AS is_weekend
FROM (SELECT meter_id, timezone('UTC', timestamp_utc) AS t FROM minute_readings)
