-- uses: unit_link_matrix, energy_points
WITH usage AS (
    SELECT root_id, unit_id, unit_name, coalesce(sum(energy), 0) AS total_usage
    FROM unit_link_matrix
    LEFT JOIN energy_points
        ON series_url = nullif(energy_link, '') AND start_local >= '2024-04-09 10:20:00'
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY root_id ORDER BY round(total_usage, 4) DESC, unit_id)::INT
        AS usage_rank,
    coalesce(contains(lower(unit_name), 'solceller'), false) AS is_solar,
    if(usage_rank <= 5 OR is_solar, 'priority', 'other') AS unit_group
FROM usage
