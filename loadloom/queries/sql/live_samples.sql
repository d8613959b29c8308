-- The polls that found a reading, with currents in amperes and 0 for a missing measure.
SELECT polled_at, poll_id, meter_id, timezone('UTC', reading_time) AS reading_time,
    coalesce(if(isnan(a), NULL, a), 0) AS sample_power,
    coalesce(if(isnan(i1), NULL, i1), 0) / 1000 AS current1,
    coalesce(if(isnan(i2), NULL, i2), 0) / 1000 AS current2,
    coalesce(if(isnan(i3), NULL, i3), 0) / 1000 AS current3
FROM live_polls
WHERE reading_time IS NOT NULL
