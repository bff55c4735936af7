SELECT record_id, ann_idx,
    CASE
        WHEN record_id NOT IN (SELECT record_id FROM delivered_marks) THEN 'unchanged'
        WHEN was IS NULL THEN 'inserted'
        WHEN is_now IS NULL THEN 'deleted'
        WHEN was IS DISTINCT FROM is_now THEN 'updated'
        ELSE 'unchanged'
    END AS change_type,
    unnest(coalesce(is_now, was))
FROM (SELECT record_id, ann_idx, struct_pack(r_idx, rr, beat_duration, beat_type) AS was FROM marks)
FULL JOIN (SELECT record_id, ann_idx, struct_pack(r_idx, rr, beat_duration, beat_type) AS is_now FROM delivered_marks)
USING (record_id, ann_idx)
