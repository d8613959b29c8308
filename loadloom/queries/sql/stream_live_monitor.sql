-- uses: hourly_loads, stream_monotonic_append
WITH seeds AS (
    SELECT meter_id, start_time AS sample_time, energy_import AS power FROM hourly_loads
    WHERE start_time BETWEEN '2025-04-08 08:00:00' AND '2025-04-09 08:00:00' AND power IS NOT NULL
), samples AS (
    FROM seeds
    UNION ALL
    SELECT meter_id, reading_time, sample_power FROM stream_monotonic_append p
    WHERE NOT EXISTS (FROM seeds s WHERE s.meter_id = p.meter_id AND sample_time >= reading_time)
), last_polls AS (
    SELECT meter_id, last(sample_power ORDER BY polled_at, poll_id) AS current_power
    FROM live_samples GROUP BY meter_id
)
SELECT meter_id, count(*) AS sample_count, max(sample_time) AS last_time, current_power,
    avg(power) AS avg_power, max(power) AS max_power, min(power) AS min_power,
    sum(power) / 1000 AS total_thousands
FROM samples LEFT JOIN last_polls USING (meter_id)
GROUP BY ALL
