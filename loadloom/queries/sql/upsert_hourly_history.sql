-- uses: export_hourly_history
WITH candidates AS (
    SELECT e.*, r.fetched_at
    FROM export_hourly_history e JOIN api_responses r USING (response_id)
    UNION ALL BY NAME
    SELECT meter_id, timezone('UTC', start_time) AS start_time,
        if(isnan(energy_import), NULL, energy_import) AS energy_import,
        if(isnan(energy_export), NULL, energy_export) AS energy_export
    FROM hourly_readings
)
SELECT meter_id, start_time, energy_import, energy_export,
    CASE count(response_id) OVER period WHEN 0 THEN 'kept' WHEN count(*) OVER period THEN 'inserted'
        ELSE 'updated' END AS merge_action
FROM candidates
WHERE start_time IS NOT NULL
WINDOW period AS (PARTITION BY meter_id, start_time)
QUALIFY row_number() OVER (period ORDER BY fetched_at DESC, response_id DESC, item_index DESC,
    energy_import DESC, energy_export DESC) = 1
