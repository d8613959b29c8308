-- uses: flagged_powers
SELECT meter_id, timestamp_utc, active_power_w, mild_bound, extreme_bound, is_extreme
FROM flagged_powers
WHERE is_mild
