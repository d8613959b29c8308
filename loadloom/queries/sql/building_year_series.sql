-- uses: unit_energy_links, energy_points
SELECT root_id, unit_id, unit_name, start_local, energy
FROM unit_energy_links JOIN energy_points ON series_url = nullif(energy_link, '')
WHERE year(start_local) = 2024
