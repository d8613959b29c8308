-- The units' readings that have a start; NaN counts as null.
SELECT series_url, start_local, if(isnan(energy), NULL, energy) AS energy
FROM unit_energy
WHERE start_local IS NOT NULL
