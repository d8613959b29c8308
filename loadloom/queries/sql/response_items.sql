-- uses: opened_responses
SELECT feed, source_key, fetched_at, response_id,
    (generate_subscripts(items, 1) - 1)::INT AS item_index, unnest(items) AS item
FROM opened_responses
