-- uses: segmented_loads
SELECT meter_id, start_time, energy_import, segment_id
FROM segmented_loads
QUALIFY rank() OVER (PARTITION BY meter_id ORDER BY segment_rows DESC, segment_id) = 1
