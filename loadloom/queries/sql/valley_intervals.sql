-- uses: hour_of_day_profile
WITH curve AS (
    SELECT meter_id, hour_of_day AS h, round(avg_import, 6) AS mean FROM hour_of_day_profile
), starts AS (
    SELECT meter_id, 0 AS start_hour FROM curve
    UNION
    SELECT c.meter_id, c.h
    FROM curve c
    JOIN curve a ON a.meter_id = c.meter_id AND a.h = c.h - 1 AND a.mean > c.mean
    JOIN curve b ON b.meter_id = c.meter_id AND b.h = c.h + 1 AND b.mean > c.mean
)
SELECT meter_id, (row_number() OVER by_hour - 1)::INT AS interval_index,
    'Interval ' || row_number() OVER by_hour AS interval_label,
    start_hour, lead(start_hour, 1, 23) OVER by_hour AS end_hour
FROM starts
WINDOW by_hour AS (PARTITION BY meter_id ORDER BY start_hour)
