-- uses: interval_features
SELECT meter_id, start_time, interval_index,
    if(min(COLUMNS('^lag.*')) OVER own = max(COLUMNS('^lag.*')) OVER own, 0,
        (COLUMNS('^lag.*') - avg(COLUMNS('^lag.*')) OVER own)
            / stddev_pop(COLUMNS('^lag.*')) OVER own
    ) AS "\0_scaled"
FROM interval_features
WINDOW own AS (PARTITION BY meter_id, interval_index)
