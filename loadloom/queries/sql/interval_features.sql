-- uses: asof_temperature, valley_intervals, meter_levels
WITH assigned AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY start_time, energy_import) AS place
    FROM asof_temperature JOIN valley_intervals USING (meter_id) JOIN meter_levels USING (meter_id)
    WHERE start_hour <= hour(start_time) AND hour(start_time) < end_hour
), lagged AS (
    SELECT meter_id, start_time, interval_index, energy_import,
        lag(energy_import, 24) OVER series AS lag1_import,
        lag(energy_import, 48) OVER series AS lag2_import,
        lag(energy_import, 72) OVER series AS lag3_import,
        lag(energy_import, 168) OVER series AS lag7_import,
        lag(air_temperature, 24) OVER series AS lag1_temp,
        lag(air_temperature, 48) OVER series AS lag2_temp,
        lag(air_temperature, 168) OVER series AS lag7_temp,
        greatest(energy_import - base_threshold, 0) AS peak_amount,
        first(if(energy_import IS NULL, NULL, hour(start_time)::INT)) OVER occasion AS peak_hour
    FROM assigned
    WINDOW series AS (PARTITION BY meter_id ORDER BY place),
        occasion AS (PARTITION BY meter_id, start_time::DATE, interval_index
            ORDER BY energy_import DESC NULLS LAST, start_time)
)
FROM lagged WHERE COLUMNS('^lag') IS NOT NULL
