-- uses: unit_visits
SELECT root_id, unit_id, unit_name,
    [{
        label: d.label,
        link: regexp_replace(coalesce(d.links.data.href, ''), '^/', 'https://energy.example/'),
        date_from: d.available_data.date_from,
        date_to: d.available_data.date_to
    } FOR d IN datasources] AS sources
FROM unit_visits
QUALIFY row_number() OVER (PARTITION BY root_id, unit_id ORDER BY visit_order) = 1
