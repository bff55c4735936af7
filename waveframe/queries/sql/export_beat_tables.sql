SELECT record_id, lead_no, coalesce(winner, 'NON') AS lead_name, beat_idx, start_time, rr_interval, beat_type
FROM (SELECT *, unnest([1, 2]) AS lead_no FROM timed_beats SEMI JOIN record_catalog USING (record_id) WHERE passes)
LEFT JOIN lead_names USING (record_id, lead_no)
