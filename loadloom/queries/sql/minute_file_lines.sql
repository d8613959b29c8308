-- Each data line that fits its header, with all its fields read as numbers.
WITH files AS (
    SELECT file_id, regexp_split_to_array(file_text, '\r?\n') AS lines FROM minute_files
), data_lines AS (
    SELECT file_id, split(lines[1], ';') AS header, unnest(lines[2:]) AS line FROM files
), records AS (
    SELECT file_id, header, split(line, ';') AS fields,
        fields[list_position(header, 'time')] AS time_text,
        [if(regexp_full_match(f, '[-+.\deE ]+'), try_cast(f AS DOUBLE), NULL)
            FOR f IN split(line, ';')] AS numbers
    FROM data_lines
    WHERE line <> '' AND len(fields) <= len(header)
)
SELECT file_id, nullif(fields[list_position(header, 'meter_id')], '') AS meter_id,
    CASE WHEN regexp_full_match(time_text,
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
        THEN timezone('UTC', try_cast(time_text AS TIMESTAMPTZ)) END AS timestamp_utc,
    header, numbers
FROM records
