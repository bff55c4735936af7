-- Each second of each lead with its verdict.
SELECT record_id, lead_no, floor(time_s)::BIGINT AS window_idx, count(*) AS n_samples,
    count(*) - count(voltage) AS n_missing, count(*) FILTER (abs(voltage) >= 5.115) AS n_clipped,
    max(voltage) - min(voltage) AS voltage_range,
    CASE
        WHEN 10 * n_missing > n_samples THEN 'missing'
        WHEN n_clipped > 0 THEN 'clipped'
        WHEN voltage_range = 0 THEN 'flat'
        ELSE 'good'
    END AS verdict
FROM lead_samples WHERE time_s IS NOT NULL
GROUP BY record_id, lead_no, window_idx
