SELECT b.record_id, lead_no, beat_idx, time_s AS peak_time_s,
    n_points * (time_s - t_start) / (t_end - t_start) AS grid_position,
    start_time, start_time - grid_position AS misalignment
FROM (SELECT * FROM clean_series JOIN extents USING (record_id, lead_no) WHERE n_samples > 1) s
JOIN timed_beats b ON b.record_id = s.record_id AND r_idx = sample_idx
