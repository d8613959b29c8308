-- uses: opened_responses
SELECT response_id, feed, source_key, timezone('UTC', range_start) AS range_start,
    timezone('UTC', range_end) AS range_end, timezone('UTC', fetched_at) AS fetched_at, http_status,
    CASE WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN payload IS NULL OR trim(payload) = '' THEN 'empty_payload'
        ELSE 'malformed_payload' END AS reason
FROM opened_responses
WHERE items IS NULL AND feed IN ('hourly', 'minute', 'weather', 'unit_energy', 'listing')
