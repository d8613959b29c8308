-- uses: flagged_powers
SELECT meter_id, timestamp_utc, active_power_w, rolling_mean, upper_bound
FROM flagged_powers
WHERE is_sigma
