-- uses: minute_file_lines
SELECT file_id, meter_id, timestamp_utc,
    numbers[list_position(header, 'a')] AS active_power_w,
    numbers[list_position(header, 'an')] AS active_power_neg_w,
    numbers[list_position(header, 'rp')] AS reactive_power_var,
    numbers[list_position(header, 'rn')] AS reactive_power_neg_var,
    numbers[list_position(header, 'i1')] AS phase1_current_a,
    numbers[list_position(header, 'i2')] AS phase2_current_a,
    numbers[list_position(header, 'i3')] AS phase3_current_a,
    numbers[list_position(header, 'u1')] AS phase1_voltage_v,
    numbers[list_position(header, 'u2')] AS phase2_voltage_v,
    numbers[list_position(header, 'u3')] AS phase3_voltage_v
FROM minute_file_lines
