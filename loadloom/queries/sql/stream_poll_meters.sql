-- uses: stream_minute_ingest
WITH polls AS (
    SELECT meter_id, unnest(generate_series(TIMESTAMP '2025-04-09 08:00:00',
        TIMESTAMP '2025-04-09 10:20:00', INTERVAL 1 SECOND)) AS polled_at
    FROM meters
), found AS (
    SELECT p.*, if(timestamp_utc >= polled_at - INTERVAL 5 MINUTE, timestamp_utc, NULL) AS seen,
        timestamp_utc AS last_heard
    FROM polls p
    ASOF LEFT JOIN stream_minute_ingest r ON p.meter_id = r.meter_id AND polled_at >= timestamp_utc
), runs AS (
    SELECT meter_id, seen, last_heard, min(polled_at) AS first_poll, max(polled_at) AS last_poll,
        count(*) AS poll_count
    FROM found GROUP BY ALL
)
SELECT runs.meter_id, first_poll, last_poll, poll_count, seen AS reading_time, active_power_w AS a,
    phase1_current_a AS i1, phase2_current_a AS i2, phase3_current_a AS i3
FROM runs LEFT JOIN stream_minute_ingest r ON r.meter_id = runs.meter_id AND timestamp_utc = seen
