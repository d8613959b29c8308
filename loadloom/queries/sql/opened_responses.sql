-- Every response with the list of its elements, which is null unless the response is good.
WITH bodies AS (
    SELECT *, if(http_status = 200 AND json_valid(payload), payload, NULL)::JSON AS document,
        if(feed = 'weather', document -> '$.data', document) AS body
    FROM api_responses
)
SELECT * EXCLUDE (document, body),
    if(json_type(body) = 'ARRAY', json_extract(body, '$[*]'), NULL) AS items
FROM bodies
