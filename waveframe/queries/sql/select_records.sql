SELECT * EXCLUDE (beat_idx, is_beat) FROM marks SEMI JOIN record_catalog USING (record_id)
