-- uses: morphological_modes, minute_temperature_merge
WITH slot_temperatures AS (
    SELECT meter_id, timestamp_utc::DATE AS reading_date, avg(air_temperature) AS degrees
    FROM minute_temperature_merge GROUP BY 1, 2, time_bucket(INTERVAL 15 MINUTE, timestamp_utc)
), temperatures AS (
    SELECT meter_id, reading_date, avg(degrees) AS mean_temp FROM slot_temperatures GROUP BY ALL
), shapes AS (
    SELECT meter_id, reading_date, max(pos1) AS c0, max(pos2) AS c1, max(pos3) AS c2,
        max(neg1) AS c3, max(neg2) AS c4, max(neg3) AS c5, sum(neg3) AS base_sum,
        first(slot_index ORDER BY slot_power DESC, slot_index) / 4 AS peak_hr
    FROM morphological_modes GROUP BY ALL
)
SELECT *, lag(c0, 1) OVER by_date AS lag1_c0, lag(c0, 2) OVER by_date AS lag2_c0,
    lag(c0, 7) OVER by_date AS lag7_c0
FROM shapes JOIN temperatures USING (meter_id, reading_date)
WINDOW by_date AS (PARTITION BY meter_id ORDER BY reading_date)
