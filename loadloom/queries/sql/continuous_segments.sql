-- uses: segmented_loads
SELECT * EXCLUDE step_hours FROM segmented_loads WHERE segment_rows >= 72
