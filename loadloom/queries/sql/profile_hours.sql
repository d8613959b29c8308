-- uses: complete_day_readings
WITH means AS (
    SELECT meter_id, reading_date, hour(timestamp_utc)::INT AS hour_of_day,
        avg(active_power_w) AS power
    FROM complete_day_readings WHERE active_power_w IS NOT NULL GROUP BY ALL
)
SELECT *, if(max(power) OVER meter_day > 0, power / max(power) OVER meter_day, power) AS share
FROM means
WINDOW meter_day AS (PARTITION BY meter_id, reading_date)
