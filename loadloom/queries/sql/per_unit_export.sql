-- uses: catalog_scan, energy_points
WITH chosen AS (
    SELECT DISTINCT unit_id, unit_name, series_url FROM catalog_scan
    WHERE unit_name IN ('Kjølerom øst/vest', 'Varmepumpe tak')
)
SELECT coalesce(unit_id, 'nan') || '_' || regexp_replace(unit_name, '[ /]', '_', 'g')
        || '_energy.csv' AS export_name,
    unit_id, unit_name, series_url, start_local, energy
FROM chosen JOIN energy_points USING (series_url)
WHERE start_local >= '2024-04-06' AND start_local < '2025-04-06'
