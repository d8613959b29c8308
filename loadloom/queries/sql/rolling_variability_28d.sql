-- uses: energy_points
WITH frames AS (
    SELECT series_url, start_local, count(energy) OVER frame AS value_count,
        avg(energy) OVER frame AS rolling_mean,
        if(value_count > 1 AND min(energy) OVER frame = max(energy) OVER frame, 0,
            stddev_samp(energy) OVER frame) AS rolling_std
    FROM energy_points
    WINDOW frame AS (PARTITION BY series_url ORDER BY start_local
        RANGE INTERVAL 28 DAY - INTERVAL 1 MICROSECOND PRECEDING)
    QUALIFY row_number() OVER (PARTITION BY series_url, start_local) = 1
)
SELECT *, rolling_std / nullif(rolling_mean, 0) AS rolling_coeff_var FROM frames
