-- uses: daily_peaks
SELECT meter_id, peak_hour, day_type, count(*) AS day_count FROM daily_peaks GROUP BY ALL
