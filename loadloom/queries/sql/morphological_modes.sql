-- uses: minute_powers
WITH slots AS (
    SELECT meter_id, reading_date,
        (4 * hour_of_day + minute(timestamp_utc) // 15)::INT AS slot_index,
        avg(active_power_w) AS slot_power
    FROM minute_powers GROUP BY 1, 2, 3
    QUALIFY count(slot_power) OVER (PARTITION BY meter_id, reading_date) = 96
), pass1 AS (
    SELECT *, (max(slot_power) OVER near1 + min(slot_power) OVER near1) / 2 AS r1 FROM slots
    WINDOW near1 AS (PARTITION BY meter_id, reading_date ORDER BY slot_index
        ROWS BETWEEN 4 PRECEDING AND 3 FOLLOWING)
), pass2 AS (
    SELECT *, (max(r1) OVER near2 + min(r1) OVER near2) / 2 AS r2 FROM pass1
    WINDOW near2 AS (PARTITION BY meter_id, reading_date ORDER BY slot_index
        ROWS BETWEEN 4 PRECEDING AND 3 FOLLOWING)
), pass3 AS (
    SELECT *, (max(r2) OVER near3 + min(r2) OVER near3) / 2 AS r3 FROM pass2
    WINDOW near3 AS (PARTITION BY meter_id, reading_date ORDER BY slot_index
        ROWS BETWEEN 4 PRECEDING AND 3 FOLLOWING)
)
SELECT meter_id, reading_date, slot_index, slot_power,
    slot_power - r1 AS mode1, r1 - r2 AS mode2, r2 - r3 AS mode3, r3 AS residual,
    greatest(mode1, 0) AS pos1, greatest(mode2, 0) AS pos2, greatest(mode3, 0) AS pos3,
    greatest(-mode1, 0) AS neg1, greatest(-mode2, 0) AS neg2, greatest(-mode3, 0) AS neg3
FROM pass3
