-- uses: weekly_unit_variability, unit_rolling_variability
WITH coefficients AS (
    SELECT 'static' AS ranking, unit_name, coeff_var FROM weekly_unit_variability
    UNION ALL
    SELECT 'rolling', unit_name, rolling_coeff_var FROM unit_rolling_variability
)
SELECT ranking,
    row_number() OVER (PARTITION BY ranking ORDER BY round(max(coeff_var), 6) DESC, unit_name)::INT
        AS name_rank,
    unit_name, max(coeff_var) AS max_coeff_var
FROM coefficients
WHERE unit_name IS NOT NULL AND coeff_var IS NOT NULL
GROUP BY ranking, unit_name
QUALIFY name_rank <= 10
