-- uses: response_items
SELECT response_id, item_index, source_key AS station_id,
    CASE WHEN regexp_full_match(item ->> 'referenceTime',
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
        THEN timezone('UTC', try_cast(item ->> 'referenceTime' AS TIMESTAMPTZ)) END AS observed_at,
    if(json_type(item, '$.observations[0].value') <> 'VARCHAR',
        try_cast(item ->> '$.observations[0].value' AS DOUBLE), NULL) AS air_temperature
FROM response_items
WHERE feed = 'weather'
