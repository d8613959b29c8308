-- uses: hourly_loads
SELECT meter_id, count(*) AS total_records, count(*) FILTER (energy_import IS NULL) AS null_values,
    count(*) FILTER (energy_import < 0) AS negative_values,
    (ceil(epoch(max(start_time)) / 3600) - floor(epoch(min(start_time)) / 3600) + 1)::BIGINT
        AS expected_hours,
    expected_hours - count(DISTINCT start_time) FILTER (start_time = date_trunc('hour', start_time))
        AS missing_hours
FROM hourly_loads
GROUP BY meter_id
