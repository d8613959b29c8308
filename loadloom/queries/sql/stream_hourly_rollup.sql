-- uses: hourly_rollup
SELECT meter_id, hour_start, reading_count, active_power_w AS mean_power FROM hourly_rollup
