-- uses: energy_points
WITH steps AS (
    SELECT series_url,
        epoch(start_local - lag(start_local) OVER (PARTITION BY series_url ORDER BY start_local))
            AS step
    FROM energy_points
)
SELECT series_url, count(*) AS point_count,
    count(*) >= 3 AND count(DISTINCT step) = 1 AND min(step) > 0 AS is_regular,
    if(is_regular, min(step), NULL) AS step_seconds
FROM steps
GROUP BY series_url
