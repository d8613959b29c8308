-- uses: response_items
SELECT response_id, item_index, source_key AS series_url,
    try_cast(regexp_replace(item ->> 'Start', '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        AS start_local,
    if(json_type(item, '$.Value') <> 'VARCHAR',
        try_cast(item ->> '$.Value' AS DOUBLE), NULL) AS energy
FROM response_items
WHERE feed = 'unit_energy' AND start_local >= '2025-03-09' AND start_local < '2025-04-06'
    AND regexp_full_match(item ->> 'Start',
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
