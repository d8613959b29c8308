-- uses: hourly_loads
SELECT meter_id,
    row_number() OVER (PARTITION BY meter_id
        ORDER BY start_time DESC, energy_import DESC NULLS FIRST)::INT AS recency_rank,
    start_time, energy_import
FROM hourly_loads
QUALIFY recency_rank <= 24
