WITH powers AS (
    SELECT meter_id, if(isnan(active_power_w + reactive_power_var), NULL,
            sqrt(active_power_w ** 2 + reactive_power_var ** 2)) AS apparent,
        active_power_w / nullif(apparent, 0) AS factor
    FROM minute_readings
)
SELECT meter_id, count(factor) AS factor_count, avg(apparent) AS avg_apparent_power,
    avg(factor) AS avg_power_factor
FROM powers
GROUP BY meter_id
