SELECT record_id, min(ann_idx) AS dropped_ann_idx, count(*) - 1 AS n_beats,
    count(*) FILTER (beat_idx >= 0 AND is_beat) AS n_valid, n_beats > 0 AND n_beats = n_valid AS ok
FROM marks GROUP BY record_id
