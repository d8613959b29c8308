-- uses: flagged_powers
SELECT meter_id, coalesce(f.hour_of_day, -1) AS hour_of_day,
    coalesce(f.day_type, 'All') AS day_type, count(*) AS reading_count,
    count(*) FILTER (is_sigma) AS sigma_count,
    count(*) FILTER (is_mild) AS mild_count,
    count(*) FILTER (is_extreme) AS extreme_count,
    count(*) FILTER (is_rapid_increase) AS increase_count,
    count(*) FILTER (is_rapid_change) AS change_count,
    100 * sigma_count / reading_count AS sigma_percentage,
    100 * mild_count / reading_count AS mild_percentage,
    100 * extreme_count / reading_count AS extreme_percentage,
    100 * increase_count / reading_count AS increase_percentage,
    100 * change_count / reading_count AS change_percentage
FROM flagged_powers f
GROUP BY meter_id, CUBE (f.hour_of_day, f.day_type)
