-- uses: minute_powers
SELECT meter_id, reading_date, timestamp_utc, active_power_w,
    quantile_cont(active_power_w, 0.95) OVER (PARTITION BY meter_id, reading_date) AS day_threshold
FROM minute_powers
QUALIFY active_power_w - day_threshold > 1e-6
