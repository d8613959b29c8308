-- uses: catalog_scan, energy_points
WITH steps AS (
    SELECT *,
        epoch(start_local - lag(start_local) OVER (PARTITION BY series_url ORDER BY start_local))
            AS step
    FROM energy_points WHERE start_local >= '2025-03-09' AND start_local < '2025-04-06'
), regular AS (
    SELECT series_url, floor(7 * 86400 / min(step))::BIGINT AS n FROM steps GROUP BY series_url
    HAVING count(*) >= 3 AND count(DISTINCT step) = 1 AND min(step) > 0 AND min(step) <= 7 * 86400
), frames AS (
    SELECT series_url, start_local, count(energy) OVER frame = n AS is_full,
        if(is_full, avg(energy) OVER frame, NULL) AS rolling_mean,
        CASE WHEN NOT is_full OR n = 1 THEN NULL
            WHEN min(energy) OVER frame = max(energy) OVER frame THEN 0
            ELSE stddev_samp(energy) OVER frame END AS rolling_std
    FROM steps JOIN regular USING (series_url)
    WINDOW frame AS (PARTITION BY series_url ORDER BY start_local ROWS n - 1 PRECEDING)
)
SELECT catalog_id, line_no, start_local, unit_id, unit_name, rolling_mean, rolling_std,
    rolling_std / nullif(rolling_mean, 0) AS rolling_coeff_var
FROM catalog_scan JOIN frames USING (series_url)
