WITH texts AS (
    SELECT catalog_id, array_to_string(
        [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(file_bytes), '..')], ''
    ) AS content
    FROM catalog_files
), files AS (
    SELECT catalog_id, regexp_split_to_array(content, '\r?\n') AS lines FROM texts
), numbered AS (
    SELECT catalog_id, (generate_subscripts(lines, 1) - 1)::INT AS line_no, unnest(lines) AS line
    FROM files
), records AS (
    SELECT catalog_id, line_no,
        [nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM numbered
)
SELECT catalog_id, r.line_no, r.fields[list_position(h.fields, 'unit_id')] AS unit_id,
    r.fields[list_position(h.fields, 'Name')] AS unit_name,
    r.fields[list_position(h.fields, 'Energy')] AS api_endpoint,
    if(api_endpoint LIKE 'http%', '', 'https://energy.example') || api_endpoint AS series_url
FROM records r JOIN records h USING (catalog_id)
WHERE h.line_no = 1 AND r.line_no > 2 AND list_has_all(h.fields, ['unit_id', 'Name', 'Energy'])
    AND regexp_matches(api_endpoint, '\S')
