-- uses: minute_powers
WITH powers AS (
    FROM minute_powers WHERE active_power_w IS NOT NULL
), hours AS (
    SELECT reading_date, hour_of_day, day_type, count(*) AS power_count,
        avg(active_power_w) AS mean_power
    FROM powers GROUP BY ALL
), days AS (
    SELECT reading_date, day_type, max(active_power_w) AS peak_power,
        first(timestamp_utc ORDER BY active_power_w DESC, timestamp_utc) AS peak_time,
        min(active_power_w) AS base_load
    FROM powers GROUP BY ALL
), profile AS (
    SELECT hour_of_day, day_type, avg(active_power_w) AS daytype_mean FROM powers GROUP BY ALL
), peak_hours AS (
    SELECT hour(peak_time) AS hour_of_day, day_type, count(*) AS peak_days FROM days GROUP BY ALL
)
SELECT hours.*, peak_power, peak_time, base_load, daytype_mean, coalesce(peak_days, 0) AS peak_days
FROM hours
JOIN days USING (reading_date, day_type)
JOIN profile USING (hour_of_day, day_type)
LEFT JOIN peak_hours USING (hour_of_day, day_type)
