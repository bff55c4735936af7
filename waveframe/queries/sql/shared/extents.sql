-- The span and the output grid of every series.
SELECT record_id, lead_no, n_samples, t_start, t_end, coalesce(counted, 0) AS n_beats, 2114 * n_beats AS n_points,
    (t_end - t_start) / nullif(n_points, 0) AS step
FROM (
    SELECT record_id, lead_no, count(*) AS n_samples, min(time_s) AS t_start, max(time_s) AS t_end
    FROM clean_series GROUP BY ALL
)
LEFT JOIN (SELECT record_id, count(*) AS counted FROM timed_beats GROUP BY ALL) USING (record_id)
