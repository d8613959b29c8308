-- uses: hourly_loads
SELECT *,
    (SELECT max(energy_import) FROM hourly_loads e WHERE e.meter_id = l.meter_id
        AND e.start_time = l.start_time - INTERVAL 1 DAY) AS lag1_import,
    (SELECT max(energy_import) FROM hourly_loads e WHERE e.meter_id = l.meter_id
        AND e.start_time = l.start_time - INTERVAL 2 DAY) AS lag2_import,
    (SELECT max(energy_import) FROM hourly_loads e WHERE e.meter_id = l.meter_id
        AND e.start_time = l.start_time - INTERVAL 3 DAY) AS lag3_import,
    (SELECT max(energy_import) FROM hourly_loads e WHERE e.meter_id = l.meter_id
        AND e.start_time = l.start_time - INTERVAL 7 DAY) AS lag7_import
FROM hourly_loads l
