SELECT record_id, beat_idx, r_idx + 1 AS r_idx, rr + 1 AS rr, beat_duration, beat_type, start_time, rr_interval
FROM timed_beats WHERE is_beat
