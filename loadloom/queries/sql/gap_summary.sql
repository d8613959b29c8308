-- uses: segmented_loads
WITH gaps AS (
    SELECT meter_id, count(*) FILTER (step_hours > 1.5) AS gap_count,
        max(step_hours) FILTER (step_hours > 1.5) AS largest_gap_hours
    FROM segmented_loads GROUP BY meter_id
)
SELECT meter_id, segment_id, min(start_time) AS first_time, max(start_time) AS last_time,
    segment_rows, gap_count, largest_gap_hours
FROM segmented_loads JOIN gaps USING (meter_id)
GROUP BY ALL
