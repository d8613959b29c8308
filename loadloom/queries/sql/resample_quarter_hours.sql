-- uses: minute_powers
WITH slotted AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, timestamp_utc) AS slot_start FROM minute_powers
), grid AS (
    SELECT meter_id,
        unnest(generate_series(min(slot_start), max(slot_start), INTERVAL 15 MINUTE)) AS slot_start
    FROM slotted GROUP BY meter_id
)
SELECT meter_id, slot_start, count(timestamp_utc) AS reading_count,
    avg(active_power_w) AS mean_power
FROM grid LEFT JOIN slotted USING (meter_id, slot_start)
GROUP BY ALL
