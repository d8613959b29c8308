-- uses: minute_powers
SELECT meter_id, coalesce(day_number - 1, -1)::INT AS weekday_index, minute_of_day,
    count(active_power_w) AS power_count, avg(active_power_w) AS mean_power
FROM (
    SELECT *, isodow(reading_date) AS day_number,
        (60 * hour_of_day + minute(timestamp_utc))::INT AS minute_of_day
    FROM minute_powers
)
GROUP BY meter_id, minute_of_day, ROLLUP (day_number)
