SELECT * EXCLUDE (is_beat) REPLACE (r_idx + 1 AS r_idx, rr + 1 AS rr) FROM marks WHERE beat_idx >= 0
