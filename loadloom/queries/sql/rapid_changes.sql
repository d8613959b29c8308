-- uses: flagged_powers
SELECT meter_id, timestamp_utc, active_power_w, power_change, increase_threshold, change_threshold,
    is_rapid_increase, is_rapid_change
FROM flagged_powers
WHERE is_rapid_increase OR is_rapid_change
