-- uses: hourly_loads
WITH steps AS (
    SELECT meter_id, epoch_us(start_time)
        - lag(epoch_us(start_time)) OVER (PARTITION BY meter_id ORDER BY start_time) AS step
    FROM hourly_loads QUALIFY step IS NOT NULL
), bounds AS (
    SELECT meter_id, if(min(step) = max(step), 30000000, 0) AS pad,
        min(step) - pad AS lo, max(step) + pad AS hi
    FROM steps GROUP BY meter_id
), binned AS (
    SELECT *, least(50 * (step - lo) // (hi - lo), 49)::INT AS bin_index
    FROM steps JOIN bounds USING (meter_id)
)
SELECT meter_id, bin_index, (lo + bin_index * (hi - lo) / 50) / 60e6 AS bin_from_minutes,
    (lo + (bin_index + 1) * (hi - lo) / 50) / 60e6 AS bin_to_minutes, count(*) AS step_count
FROM binned
GROUP BY ALL
