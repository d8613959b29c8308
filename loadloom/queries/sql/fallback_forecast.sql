-- uses: assign_intervals, meter_levels
SELECT meter_id, interval_index, start_hour, end_hour, as_of, base_threshold,
    greatest(avg(energy_import) - base_threshold, 0) AS predicted_amount,
    hour(first(start_time ORDER BY energy_import DESC, start_time))::DOUBLE AS predicted_hour,
    avg(energy_import) AS total_predicted_peak, 'low' AS reliability
FROM assign_intervals JOIN meter_levels USING (meter_id)
WHERE energy_import IS NOT NULL AND end_hour >= hour(as_of)
GROUP BY meter_id, interval_index, start_hour, end_hour, as_of, base_threshold
