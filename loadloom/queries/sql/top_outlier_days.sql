-- uses: flagged_powers
WITH candidates AS (
    SELECT 'meter' AS report_scope, meter_id, reading_date,
        count(*) FILTER (is_mild) AS outlier_count
    FROM flagged_powers GROUP BY ALL
    UNION ALL
    SELECT 'fleet', '*', reading_date, count(*) FROM flagged_powers WHERE is_sigma GROUP BY ALL
)
SELECT report_scope, meter_id,
    row_number() OVER (PARTITION BY report_scope, meter_id
        ORDER BY outlier_count DESC, reading_date)::INT AS day_rank,
    reading_date, outlier_count
FROM candidates
QUALIFY day_rank <= if(report_scope = 'meter', 3, 5)
