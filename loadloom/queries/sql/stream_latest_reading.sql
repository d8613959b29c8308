SELECT meter_id, poll_id, timezone('UTC', reading_time) AS reading_time,
    if(isnan(COLUMNS(['a', 'i1', 'i2', 'i3'])), NULL, COLUMNS(['a', 'i1', 'i2', 'i3']))
FROM live_polls
WHERE reading_time BETWEEN '2025-04-09 10:15:00+00' AND '2025-04-09 10:20:00+00'
QUALIFY row_number() OVER (PARTITION BY meter_id
    ORDER BY reading_time DESC, polled_at DESC, poll_id DESC) = 1
