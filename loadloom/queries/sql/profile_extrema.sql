-- uses: profile_hours
WITH curve AS (
    SELECT meter_id, hour_of_day, avg(share) AS mean_normalized, round(avg(share), 9) AS height
    FROM profile_hours GROUP BY ALL
), islands AS (
    SELECT *, hour_of_day - row_number() OVER (PARTITION BY meter_id, height ORDER BY hour_of_day)
        AS island
    FROM curve
), runs AS (
    SELECT *, min(hour_of_day) OVER run AS opens, max(hour_of_day) OVER run AS closes
    FROM islands WINDOW run AS (PARTITION BY meter_id, height, island)
)
SELECT r.meter_id, r.hour_of_day, r.mean_normalized,
    CASE WHEN r.hour_of_day <> (opens + closes) // 2 THEN 'none'
        WHEN a.height < r.height AND b.height < r.height THEN 'peak'
        WHEN a.height > r.height AND b.height > r.height THEN 'valley' ELSE 'none' END AS extremum
FROM runs r
LEFT JOIN curve a ON a.meter_id = r.meter_id AND a.hour_of_day = opens - 1
LEFT JOIN curve b ON b.meter_id = r.meter_id AND b.hour_of_day = closes + 1
