-- uses: decompose_daily_load
WITH errors AS (
    SELECT meter_id, reading_date,
        abs(total_peak_load - lag(total_peak_load) OVER by_date) AS size_error,
        abs(peak_load_hour - lag(peak_load_hour) OVER by_date) AS timing_error
    FROM decompose_daily_load WHERE total_peak_load IS NOT NULL
    WINDOW by_date AS (PARTITION BY meter_id ORDER BY reading_date)
    QUALIFY size_error IS NOT NULL
), tested AS (
    SELECT *, count(*) OVER (PARTITION BY meter_id) AS forecast_days FROM errors
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY reading_date DESC)
        <= ceil(forecast_days / 5)
)
SELECT meter_id, forecast_days, count(*) AS test_days, min(reading_date) AS first_test_date,
    avg(size_error) AS size_mae, avg(timing_error) AS timing_mae
FROM tested
GROUP BY ALL
