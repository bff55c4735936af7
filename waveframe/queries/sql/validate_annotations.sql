SELECT * FROM (
    SELECT m.record_id, ann_idx, unnest([
        CASE WHEN NOT is_beat THEN 'not_a_beat' END,
        CASE WHEN coalesce(r_idx, -1) < 0 THEN 'bad_position' END,
        CASE WHEN coalesce(rr, 0) < 1 THEN 'bad_length' END,
        CASE WHEN rr > 2114 THEN 'too_long' END,
        CASE WHEN r_idx IS NOT NULL AND sample_idx IS NULL THEN 'no_sample' END,
        CASE WHEN r_idx <= previous THEN 'out_of_order' END
    ]) AS problem
    FROM (SELECT *, lag(r_idx) OVER (PARTITION BY record_id ORDER BY ann_idx) AS previous FROM marks) m
    LEFT JOIN samples s ON s.record_id = m.record_id AND sample_idx = r_idx
)
WHERE problem IS NOT NULL
