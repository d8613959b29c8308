-- uses: decompose_daily_load, minute_temperature_merge
WITH complete AS (
    SELECT *, timestamp_utc::DATE AS reading_date FROM minute_temperature_merge
    QUALIFY count(*) OVER (PARTITION BY meter_id, reading_date) >= 1152
), meter_hours AS (
    SELECT reading_date, avg(air_temperature) AS degrees
    FROM complete GROUP BY meter_id, reading_date, hour(timestamp_utc)
), dates AS (
    SELECT reading_date, avg(degrees) AS air_temperature FROM meter_hours GROUP BY reading_date
)
SELECT meter_id, reading_date, total_peak_load, peak_load_hour,
    lag(total_peak_load, 1) OVER by_date AS lag1_peak,
    lag(total_peak_load, 2) OVER by_date AS lag2_peak,
    lag(total_peak_load, 7) OVER by_date AS lag7_peak, air_temperature
FROM decompose_daily_load LEFT JOIN dates USING (reading_date)
WINDOW by_date AS (PARTITION BY meter_id ORDER BY reading_date)
