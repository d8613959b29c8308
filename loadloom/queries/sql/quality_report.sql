-- uses: auto_hourly
WITH per_meter AS (
    SELECT meter_id, count(*) AS total_records, count(*) FILTER (power IS NULL) AS null_values,
        count(*) FILTER (power < 0) AS negative_values,
        (ceil(epoch(max(t)) / 3600) - floor(epoch(min(t)) / 3600) + 1)::BIGINT
            AS expected_hours,
        expected_hours - count(DISTINCT t) FILTER (t = date_trunc('hour', t))
            AS missing_hours
    FROM auto_hourly AS records(meter_id, t, power)
    GROUP BY meter_id
), scopes AS (
    SELECT 'meter' AS report_scope, * FROM per_meter
    UNION ALL
    SELECT 'fleet', '*', coalesce(sum(COLUMNS(* EXCLUDE meter_id)), 0)::BIGINT FROM per_meter
)
SELECT *, 100 * null_values / nullif(total_records, 0) AS null_percentage,
    100 * negative_values / nullif(total_records, 0) AS negative_percentage,
    100 * missing_hours / nullif(expected_hours, 0) AS missing_hours_percentage
FROM scopes
