-- uses: minute_powers
SELECT meter_id, timestamp_utc, active_power_w, reading_date
FROM minute_powers
QUALIFY count(*) OVER (PARTITION BY meter_id, reading_date) >= 1152
