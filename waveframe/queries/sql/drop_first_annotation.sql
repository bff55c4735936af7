SELECT * EXCLUDE (is_beat) FROM marks WHERE beat_idx >= 0
