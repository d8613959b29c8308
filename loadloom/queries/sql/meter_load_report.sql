-- uses: flagged_powers, top_peak_hours
WITH bases AS (
    SELECT meter_id, avg(base_load) AS base FROM daily_peaks GROUP BY meter_id
), usual AS (
    SELECT meter_id, string_agg(peak_hour, ',' ORDER BY hour_rank) AS hour_list
    FROM top_peak_hours GROUP BY meter_id
)
SELECT meter_id, min(timestamp_utc) AS first_time, max(timestamp_utc) AS last_time,
    count(*) AS total_readings,
    100 * (1 - total_readings / (floor(epoch(last_time - first_time) / 60) + 1))
        AS missing_percentage,
    max(p) AS peak_power, avg(p) AS avg_power, max(base) AS base_load,
    peak_power / nullif(avg_power, 0) AS peak_to_avg,
    avg(p) FILTER (day_type = 'Weekday') AS weekday_avg,
    avg(p) FILTER (day_type = 'Weekend') AS weekend_avg,
    weekend_avg / nullif(weekday_avg, 0) AS weekend_ratio,
    coalesce(max(hour_list), '') AS peak_hours, count(*) FILTER (is_mild) AS mild_count,
    count(*) FILTER (is_extreme) AS extreme_count, count(*) FILTER (is_rapid_change) AS rapid_count
FROM flagged_powers LEFT JOIN bases USING (meter_id) LEFT JOIN usual USING (meter_id)
GROUP BY meter_id
