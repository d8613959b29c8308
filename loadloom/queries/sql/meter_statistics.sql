-- uses: minute_powers
SELECT meter_id, count(*) AS total_readings, count(active_power_w) AS power_count,
    min(timestamp_utc) AS first_time, max(timestamp_utc) AS last_time,
    avg(active_power_w) AS mean_power, stddev_samp(active_power_w) AS std_power,
    min(active_power_w) AS min_power, quantile_cont(active_power_w, 0.25) AS p25_power,
    median(active_power_w) AS p50_power, quantile_cont(active_power_w, 0.75) AS p75_power,
    max(active_power_w) AS max_power
FROM minute_powers
GROUP BY meter_id
