-- uses: meter_levels
SELECT meter_id, start_time, energy_import, base_threshold,
    coalesce(energy_import > base_threshold, false) AS is_peak,
    if(is_peak, energy_import - base_threshold, 0) AS peak_amount
FROM hourly_loads JOIN meter_levels USING (meter_id)
