-- uses: profile_hours
FROM (SELECT meter_id, reading_date, hour_of_day, power FROM profile_hours)
PIVOT (max(power) FOR hour_of_day IN (
    0 AS hour_0, 1 AS hour_1, 2 AS hour_2, 3 AS hour_3, 4 AS hour_4, 5 AS hour_5, 6 AS hour_6,
    7 AS hour_7, 8 AS hour_8, 9 AS hour_9, 10 AS hour_10, 11 AS hour_11, 12 AS hour_12,
    13 AS hour_13, 14 AS hour_14, 15 AS hour_15, 16 AS hour_16, 17 AS hour_17, 18 AS hour_18,
    19 AS hour_19, 20 AS hour_20, 21 AS hour_21, 22 AS hour_22, 23 AS hour_23
))
