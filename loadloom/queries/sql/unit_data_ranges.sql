-- uses: first_visits
WITH kinds AS (
    SELECT *, unnest(['Energy', 'Temperature', 'Volume water', 'Co2', 'Heating degree', 'Cost',
        'Peak High', 'Zone Cost']) AS data_type
    FROM first_visits
), matched AS (
    SELECT *, list_last([s FOR s IN sources
        IF lower(regexp_replace(s.label, '^\s+|\s+$', '', 'g')) = lower(data_type)]) AS found
    FROM kinds
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(found.date_from,
            '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
            THEN timezone('UTC', try_cast(found.date_from AS TIMESTAMPTZ)) END AS opens,
        CASE WHEN regexp_full_match(found.date_to,
            '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
            THEN timezone('UTC', try_cast(found.date_to AS TIMESTAMPTZ)) END AS closes
    FROM matched
)
SELECT root_id, unit_id, data_type, unit_name, coalesce(found.link, '') AS data_link,
    coalesce(found.date_from, '') AS date_from, coalesce(found.date_to, '') AS date_to,
    floor((epoch_us(closes) - epoch_us(opens)) / 86400e6)::INT AS duration_days
FROM parsed
