-- uses: minute_powers
WITH ranked AS (
    SELECT *, count(*) OVER meter AS n,
        row_number() OVER (meter ORDER BY active_power_w DESC NULLS LAST) - 1 AS curve_position
    FROM minute_powers WINDOW meter AS (PARTITION BY meter_id)
)
SELECT meter_id, curve_position, active_power_w,
    if(n = 1, 0, 100 * curve_position / (n - 1)) AS time_percentage,
    max(active_power_w) FILTER (curve_position = n // 20) OVER curve AS peak_5pct,
    max(active_power_w) FILTER (curve_position = n // 2) OVER curve AS load_50pct
FROM ranked
WINDOW curve AS (PARTITION BY meter_id)
