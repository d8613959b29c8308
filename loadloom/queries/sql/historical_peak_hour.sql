-- uses: hour_of_day_profile
SELECT meter_id, hour_of_day AS peak_hour, avg_import
FROM hour_of_day_profile
WHERE avg_import IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY meter_id
    ORDER BY round(avg_import, 6) DESC, hour_of_day) = 1
