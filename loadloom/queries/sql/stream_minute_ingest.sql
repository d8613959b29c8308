-- uses: fetched_minutes
SELECT * EXCLUDE (fetched_at, response_id, item_index)
FROM fetched_minutes
WHERE timestamp_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY meter_id, timestamp_utc
    ORDER BY fetched_at DESC, response_id DESC, item_index DESC) = 1
