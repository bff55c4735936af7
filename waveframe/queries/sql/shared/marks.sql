-- The distinct annotations; beat_idx is -1 for a record's first.
SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ann_idx) - 2 AS beat_idx,
    coalesce(length(beat_type) = 1 AND contains('NLRBAaJSVrFejnE/fQ?', beat_type), false) AS is_beat
FROM (SELECT DISTINCT record_id, ann_idx, r_idx, rr, beat_duration, beat_type FROM annotations)
