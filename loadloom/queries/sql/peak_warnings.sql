-- uses: assign_intervals, meter_levels
WITH peaks AS (
    FROM assign_intervals JOIN meter_levels USING (meter_id)
    WHERE energy_import IS NOT NULL AND end_hour > hour(as_of)
    QUALIFY row_number() OVER (PARTITION BY meter_id, interval_index, start_time::DATE
        ORDER BY energy_import DESC, start_time) = 1
), forecasts AS (
    SELECT meter_id, interval_index, start_hour, end_hour, as_of,
        avg(energy_import) - base_threshold AS predicted_amount,
        avg(hour(start_time)) AS predicted_hour,
        base_threshold + greatest(predicted_amount, 0) AS total_predicted_peak,
        60 * (floor(predicted_hour) - hour(as_of)) - minute(as_of) AS ahead
    FROM peaks GROUP BY meter_id, interval_index, start_hour, end_hour, as_of, base_threshold
)
SELECT meter_id, interval_index, start_hour, end_hour, as_of,
    round_even(round(100 * COLUMNS('predicted'), 7), 0) / 100,
    if(ahead < 0, ahead + 1440, ahead)::INT AS minutes_until_peak
FROM forecasts
WHERE minutes_until_peak >= 30 AND start_hour <= predicted_hour AND predicted_hour < end_hour
