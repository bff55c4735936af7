SELECT record_id, lead_no, grid_idx, t_start + grid_idx * step AS time_s
FROM (SELECT *, unnest(range(n_points)) AS grid_idx FROM extents)
