-- uses: profile_hours
SELECT meter_id, reading_date, if(count(*) = 24, sum(least(share, b)), NULL) AS total_base_load,
    if(count(*) = 24, sum(greatest(share - b, 0)), NULL) AS total_peak_load,
    if(count(*) = 24, first(hour_of_day ORDER BY greatest(share - b, 0) DESC, hour_of_day), NULL)
        AS peak_load_hour
FROM (SELECT *, median(share) OVER (PARTITION BY meter_id, reading_date) AS b FROM profile_hours)
GROUP BY meter_id, reading_date
