-- uses: export_minute_history
SELECT fetched_at, response_id, item_index, meter_id,
    CASE WHEN regexp_full_match(time_text,
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
        THEN timezone('UTC', try_cast(time_text AS TIMESTAMPTZ)) END AS timestamp_utc,
    a AS active_power_w,
    an AS active_power_neg_w,
    rp AS reactive_power_var,
    rn AS reactive_power_neg_var,
    i1 AS phase1_current_a,
    i2 AS phase2_current_a,
    i3 AS phase3_current_a,
    u1 AS phase1_voltage_v,
    u2 AS phase2_voltage_v,
    u3 AS phase3_voltage_v
FROM export_minute_history JOIN api_responses USING (response_id)
