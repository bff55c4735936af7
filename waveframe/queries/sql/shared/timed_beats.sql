-- The annotations after each record's first, evenly retimed.
SELECT *, first_value(r_idx) OVER (PARTITION BY record_id ORDER BY beat_idx) + 1 + 2114 * beat_idx AS start_time,
    2114::BIGINT AS rr_interval, bool_and(is_beat) OVER (PARTITION BY record_id) AS passes
FROM marks
WHERE beat_idx >= 0
