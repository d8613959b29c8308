-- uses: response_items
SELECT response_id, item_index, source_key AS meter_id, item ->> 'time' AS time_text,
    if(json_type(item, '$.a') <> 'VARCHAR', try_cast(item ->> '$.a' AS DOUBLE), NULL) AS a,
    if(json_type(item, '$.an') <> 'VARCHAR', try_cast(item ->> '$.an' AS DOUBLE), NULL) AS an,
    if(json_type(item, '$.rp') <> 'VARCHAR', try_cast(item ->> '$.rp' AS DOUBLE), NULL) AS rp,
    if(json_type(item, '$.rn') <> 'VARCHAR', try_cast(item ->> '$.rn' AS DOUBLE), NULL) AS rn,
    if(json_type(item, '$.i1') <> 'VARCHAR', try_cast(item ->> '$.i1' AS DOUBLE), NULL) AS i1,
    if(json_type(item, '$.i2') <> 'VARCHAR', try_cast(item ->> '$.i2' AS DOUBLE), NULL) AS i2,
    if(json_type(item, '$.i3') <> 'VARCHAR', try_cast(item ->> '$.i3' AS DOUBLE), NULL) AS i3,
    if(json_type(item, '$.u1') <> 'VARCHAR', try_cast(item ->> '$.u1' AS DOUBLE), NULL) AS u1,
    if(json_type(item, '$.u2') <> 'VARCHAR', try_cast(item ->> '$.u2' AS DOUBLE), NULL) AS u2,
    if(json_type(item, '$.u3') <> 'VARCHAR', try_cast(item ->> '$.u3' AS DOUBLE), NULL) AS u3
FROM response_items
WHERE feed = 'minute'
