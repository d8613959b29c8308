-- uses: minute_powers
WITH numbered AS (
    SELECT *, active_power_w AS p,
        row_number() OVER (PARTITION BY meter_id ORDER BY timestamp_utc, active_power_w) AS place
    FROM minute_powers
), framed AS (
    SELECT *, avg(p) OVER rolling AS rolling_mean,
        avg(p) OVER rolling + 3 * stddev_samp(p) OVER rolling AS upper_bound,
        avg(p) OVER tier + 2 * stddev_samp(p) OVER tier AS mild_bound,
        avg(p) OVER tier + 3 * stddev_samp(p) OVER tier AS extreme_bound,
        p - lag(p) OVER (PARTITION BY meter_id ORDER BY place) AS power_change
    FROM numbered
    WINDOW rolling AS (PARTITION BY meter_id ORDER BY place ROWS 29 PRECEDING),
        tier AS (PARTITION BY meter_id ORDER BY place ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
), thresholds AS (
    SELECT meter_id, quantile_cont(power_change, 0.99) AS increase_threshold,
        quantile_cont(abs(power_change), 0.99) AS change_threshold
    FROM framed GROUP BY meter_id
)
SELECT *, p - upper_bound > 1e-6 AS is_sigma, p - mild_bound > 1e-6 AS is_mild,
    p - extreme_bound > 1e-6 AS is_extreme,
    power_change - increase_threshold > 1e-6 AS is_rapid_increase,
    abs(power_change) - change_threshold > 1e-6 AS is_rapid_change
FROM framed JOIN thresholds USING (meter_id)
