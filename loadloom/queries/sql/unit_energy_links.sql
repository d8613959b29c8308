-- uses: first_visits
SELECT root_id, unit_id, unit_name,
    coalesce(list_last([s.link FOR s IN sources IF lower(s.label) = 'energy']), '') AS energy_link
FROM first_visits
