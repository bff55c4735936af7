SELECT record_id, lead_no, coalesce(winner, 'NON') AS lead_name, coalesce(rivals, 0) AS n_names,
    record_id || '_' || lead_name || '_2114.csv' AS signal_file,
    record_id || '_' || lead_name || '__RR_2114.csv' AS beat_file,
    count(*) OVER (PARTITION BY record_id, lead_name) = 2 AS name_clash
FROM (SELECT DISTINCT record_id, lead_no FROM lead_samples)
LEFT JOIN lead_names USING (record_id, lead_no)
