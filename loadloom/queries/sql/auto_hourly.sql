-- uses: minute_powers
WITH frequent AS (
    SELECT meter_id FROM minute_powers GROUP BY meter_id
    HAVING min(timestamp_utc, 2)[2] < min(timestamp_utc) + INTERVAL 1 HOUR
)
SELECT meter_id, date_trunc('hour', timestamp_utc) AS timestamp_utc,
    avg(active_power_w) AS active_power_w
FROM minute_powers SEMI JOIN frequent USING (meter_id)
GROUP BY 1, 2
UNION ALL
SELECT meter_id, timestamp_utc, active_power_w
FROM minute_powers ANTI JOIN frequent USING (meter_id)
