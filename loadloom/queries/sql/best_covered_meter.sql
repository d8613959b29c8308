-- uses: continuous_segments
SELECT meter_id, count(*) AS usable_rows, count(DISTINCT segment_id) AS usable_segments
FROM continuous_segments
GROUP BY meter_id
ORDER BY usable_rows DESC, meter_id
LIMIT 1
