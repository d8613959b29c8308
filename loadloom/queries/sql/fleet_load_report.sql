-- uses: flagged_powers
WITH dates AS (
    SELECT min(p) AS base, first(hour_of_day ORDER BY p DESC, timestamp_utc) AS peak_hour
    FROM flagged_powers WHERE p IS NOT NULL GROUP BY reading_date
), usual AS (
    SELECT peak_hour, count(*) AS n FROM dates GROUP BY peak_hour ORDER BY n DESC, peak_hour LIMIT 3
)
SELECT count(*) AS total_readings,
    max(p) AS peak_power, avg(p) AS avg_power, (SELECT avg(base) FROM dates) AS base_load,
    peak_power / nullif(avg_power, 0) AS peak_to_avg,
    avg(p) FILTER (day_type = 'Weekday') AS weekday_avg,
    avg(p) FILTER (day_type = 'Weekend') AS weekend_avg,
    weekend_avg / nullif(weekday_avg, 0) AS weekend_ratio,
    avg(p / nullif(sqrt(p ** 2 + reactive_power_var ** 2), 0)) AS avg_power_factor,
    (SELECT coalesce(string_agg(peak_hour, ',' ORDER BY n DESC, peak_hour), '') FROM usual)
        AS peak_hours,
    count(*) FILTER (is_sigma AND day_type = 'Weekday') AS weekday_anomalies,
    count(*) FILTER (is_sigma AND day_type = 'Weekend') AS weekend_anomalies
FROM flagged_powers
