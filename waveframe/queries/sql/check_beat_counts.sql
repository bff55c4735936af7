SELECT record_id, count(*) - 1 AS n_beats, count(*) FILTER (beat_idx >= 0 AND is_beat) AS n_valid,
    n_beats > 0 AND n_beats = n_valid AS ok,
    min(ann_idx) FILTER (beat_idx >= 0 AND NOT is_beat) AS first_bad_ann_idx
FROM marks GROUP BY record_id
