-- uses: fetched_minutes
SELECT * EXCLUDE (fetched_at, response_id, item_index) FROM fetched_minutes
