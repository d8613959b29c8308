-- uses: opened_responses
WITH ranges AS (
    SELECT meter_id, 'hourly' AS feed, timezone('UTC', collect_from) AS since,
        INTERVAL 7 DAY AS step
    FROM meters
    UNION ALL
    SELECT meter_id, 'minute', TIMESTAMP '2025-04-09 08:00:00', INTERVAL 1 HOUR FROM meters
), starts AS (
    SELECT *, unnest(range(since, TIMESTAMP '2025-04-09 10:20:00', step)) AS range_start FROM ranges
), chunks AS (
    SELECT meter_id, feed, range_start,
        least(range_start + step, TIMESTAMP '2025-04-09 10:20:00') AS range_end
    FROM starts
)
SELECT c.*, count(r.response_id) AS attempts,
    CASE WHEN count(items) > 0 THEN 'ok' WHEN count(r.response_id) > 0 THEN 'failed'
        ELSE 'absent' END AS outcome,
    last(r.response_id ORDER BY fetched_at, r.response_id) FILTER (items IS NOT NULL)
        AS response_id,
    last(len(items)::INT ORDER BY fetched_at, r.response_id) FILTER (items IS NOT NULL)
        AS record_count
FROM chunks c
LEFT JOIN opened_responses r ON r.feed = c.feed AND r.source_key = c.meter_id
    AND timezone('UTC', r.range_start) = c.range_start
    AND timezone('UTC', r.range_end) = c.range_end
GROUP BY ALL
