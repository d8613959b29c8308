-- uses: daily_peaks
SELECT meter_id,
    row_number() OVER (PARTITION BY meter_id ORDER BY count(*) DESC, peak_hour)::INT AS hour_rank,
    peak_hour, count(*) AS day_count
FROM daily_peaks
GROUP BY meter_id, peak_hour
QUALIFY hour_rank <= 3
