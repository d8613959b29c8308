-- uses: fallback_forecast
WITH checks AS (
    SELECT DISTINCT meter_id,
        time_bucket(INTERVAL 15 MINUTE, timezone('UTC', polled_at)) AS check_time
    FROM live_polls
)
SELECT meter_id, interval_index, check_time,
    check_time::DATE + to_minutes(floor(60 * predicted_hour)::INT) AS peak_time,
    date_diff('minute', check_time, peak_time)::INT AS minutes_ahead, predicted_amount
FROM checks JOIN fallback_forecast USING (meter_id)
WHERE minutes_ahead BETWEEN 30 AND 45
