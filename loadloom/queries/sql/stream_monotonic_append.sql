-- uses: live_samples
SELECT * EXCLUDE polled_at
FROM live_samples
QUALIFY coalesce(reading_time > max(reading_time) OVER (PARTITION BY meter_id
    ORDER BY polled_at, poll_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
