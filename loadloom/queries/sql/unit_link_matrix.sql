-- uses: first_visits
SELECT root_id, unit_id, unit_name,
    coalesce(list_last([s.link FOR s IN sources IF s.label = 'Energy']), '')
        AS energy_link,
    coalesce(list_last([s.link FOR s IN sources IF s.label = 'Temperature']), '')
        AS temperature_link,
    coalesce(list_last([s.link FOR s IN sources IF s.label = 'Volume water']), '')
        AS volume_water_link,
    coalesce(list_last([s.link FOR s IN sources IF s.label = 'Co2']), '')
        AS co2_link,
    coalesce(list_last([s.link FOR s IN sources IF s.label = 'Heating degree']), '')
        AS heating_degree_link,
    coalesce(list_last([s.link FOR s IN sources IF s.label = 'Cost']), '')
        AS cost_link,
    coalesce(list_last([s.link FOR s IN sources IF s.label = 'Peak High']), '')
        AS peak_high_link,
    coalesce(list_last([s.link FOR s IN sources IF s.label = 'Zone Cost']), '')
        AS zone_cost_link
FROM first_visits
