SELECT record_id, lead_no, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS n_samples
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY record_id, lead_no ORDER BY ms) AS episode
    FROM (
        SELECT record_id, lead_no, floor(time_s * 1000 + 0.5)::BIGINT AS ms,
            ms - lag(ms) OVER (PARTITION BY record_id, lead_no ORDER BY ms) >= 2000 AS opens
        FROM lead_samples WHERE time_s IS NOT NULL AND voltage IS NULL
    )
)
GROUP BY record_id, lead_no, episode
