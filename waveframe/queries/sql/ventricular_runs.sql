SELECT record_id, min(ann_idx) AS first_ann_idx, max(ann_idx) AS last_ann_idx, count(*) AS n_beats,
    last(r_idx ORDER BY ann_idx) - first(r_idx ORDER BY ann_idx) AS span_samples
FROM (
    SELECT *, beat_type IN ('V', 'r', 'E') AS ventricular,
        row_number() OVER (PARTITION BY record_id ORDER BY ann_idx)
            - row_number() OVER (PARTITION BY record_id, ventricular ORDER BY ann_idx) AS run
    FROM marks WHERE is_beat
)
WHERE ventricular
GROUP BY record_id, run HAVING count(*) > 1
