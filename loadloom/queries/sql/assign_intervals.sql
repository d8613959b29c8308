-- uses: valley_intervals
SELECT l.*, i.* EXCLUDE meter_id
FROM hourly_loads l
JOIN valley_intervals i
    ON i.meter_id = l.meter_id AND start_hour <= hour(start_time) AND hour(start_time) < end_hour
