-- uses: response_items
SELECT response_id, item_index, source_key AS meter_id,
    CASE WHEN regexp_full_match(item ->> 'startTime',
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
        THEN timezone('UTC', try_cast(item ->> 'startTime' AS TIMESTAMPTZ)) END AS start_time,
    CASE WHEN regexp_full_match(item ->> 'endTime',
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
        THEN timezone('UTC', try_cast(item ->> 'endTime' AS TIMESTAMPTZ)) END AS end_time,
    if(json_type(item, '$.duration') <> 'VARCHAR',
        try_cast(item ->> '$.duration' AS DOUBLE), NULL) AS duration_s,
    if(json_type(item, '$.startMeasureImport') <> 'VARCHAR',
        try_cast(item ->> '$.startMeasureImport' AS DOUBLE), NULL) AS start_measure_import,
    if(json_type(item, '$.endMeasureImport') <> 'VARCHAR',
        try_cast(item ->> '$.endMeasureImport' AS DOUBLE), NULL) AS end_measure_import,
    if(json_type(item, '$.startMeasureExport') <> 'VARCHAR',
        try_cast(item ->> '$.startMeasureExport' AS DOUBLE), NULL) AS start_measure_export,
    if(json_type(item, '$.endMeasureExport') <> 'VARCHAR',
        try_cast(item ->> '$.endMeasureExport' AS DOUBLE), NULL) AS end_measure_export,
    if(json_type(item, '$.import') <> 'VARCHAR',
        try_cast(item ->> '$.import' AS DOUBLE), NULL) AS energy_import,
    if(json_type(item, '$.export') <> 'VARCHAR',
        try_cast(item ->> '$.export' AS DOUBLE), NULL) AS energy_export
FROM response_items
WHERE feed = 'hourly'
