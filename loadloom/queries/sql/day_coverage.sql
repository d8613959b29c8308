-- uses: minute_powers
SELECT meter_id, count(*) AS original_days, count(*) FILTER (n >= 1152) AS complete_days,
    original_days - complete_days AS missing_days
FROM (SELECT meter_id, reading_date, count(*) AS n FROM minute_powers GROUP BY ALL)
GROUP BY meter_id
