-- uses: minute_powers
SELECT meter_id, day_type, hour_of_day, count(active_power_w) AS power_count,
    avg(active_power_w) AS mean_power
FROM minute_powers
GROUP BY ALL
