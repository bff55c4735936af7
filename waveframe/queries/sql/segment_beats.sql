SELECT b.record_id, lead_no, beat_idx,
    (row_number() OVER (PARTITION BY b.record_id, lead_no, beat_idx ORDER BY time_s) - 1)::INT AS point_idx,
    sample_idx, time_s, voltage, beat_type
FROM timed_beats b JOIN clean_series s ON b.record_id = s.record_id AND sample_idx > r_idx AND sample_idx <= r_idx + rr
