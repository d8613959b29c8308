-- uses: hourly_loads
WITH steps AS (
    SELECT *, epoch(start_time - lag(start_time) OVER (PARTITION BY meter_id ORDER BY start_time))
        / 3600 AS step_hours
    FROM hourly_loads
), numbered AS (
    SELECT *, 1 + count(*) FILTER (step_hours > 1.5)
        OVER (PARTITION BY meter_id ORDER BY start_time)::INT AS segment_id
    FROM steps
)
SELECT *, count(*) OVER (PARTITION BY meter_id, segment_id) AS segment_rows FROM numbered
