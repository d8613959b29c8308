-- uses: minute_powers
WITH steps AS (
    SELECT *, timestamp_utc > INTERVAL 90 MINUTE
        + lag(timestamp_utc) OVER (PARTITION BY meter_id ORDER BY timestamp_utc) AS after_gap
    FROM minute_powers
), numbered AS (
    SELECT *,
        count(*) FILTER (after_gap) OVER (PARTITION BY meter_id ORDER BY timestamp_utc) AS gaps
    FROM steps
)
SELECT meter_id, min(timestamp_utc) AS first_time, max(timestamp_utc) AS last_time,
    count(*) AS segment_rows
FROM numbered
GROUP BY meter_id, gaps
