-- uses: minute_powers
SELECT meter_id, reading_date, active_power_w AS peak_power, timestamp_utc AS peak_time,
    hour_of_day AS peak_hour, min(active_power_w) OVER meter_day AS base_load,
    (isodow(reading_date) - 1)::INT AS weekday_index, day_type
FROM minute_powers
WHERE active_power_w IS NOT NULL
WINDOW meter_day AS (PARTITION BY meter_id, reading_date)
QUALIFY row_number() OVER (meter_day ORDER BY active_power_w DESC, timestamp_utc) = 1
