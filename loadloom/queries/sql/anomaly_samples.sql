-- uses: anomaly_timeline
SELECT anomaly_type, (timeline_position + 1)::INT AS sample_rank, meter_id, start_time,
    energy_import, greatest(type_total - 5, 0) AS more_count
FROM anomaly_timeline
WHERE timeline_position < 5
