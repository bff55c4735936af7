SELECT request_id, grid_idx::INT AS grid_idx, record_id,
    start_s + (grid_idx * (stop_s - start_s)) / greatest(steps - 1, 1) AS time_s
FROM (SELECT *, unnest(range(steps)) AS grid_idx FROM excerpt_requests WHERE isfinite(start_s) AND isfinite(stop_s))
