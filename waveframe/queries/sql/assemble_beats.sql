SELECT record_id, unnest([1, 2]) AS lead_no, beat_idx, start_time, rr_interval, beat_type
FROM timed_beats WHERE passes
