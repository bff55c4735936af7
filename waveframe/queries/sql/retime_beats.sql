SELECT record_id, beat_idx, ann_idx, start_time, rr_interval FROM timed_beats
