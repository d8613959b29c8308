-- uses: minute_powers
SELECT meter_id, day_type, reading_date, count(*) AS reading_count
FROM minute_powers
GROUP BY meter_id, day_type, reading_date
HAVING count(*) >= 1380
QUALIFY row_number() OVER (PARTITION BY meter_id, day_type ORDER BY reading_date) = 1
