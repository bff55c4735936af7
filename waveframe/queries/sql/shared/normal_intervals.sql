-- The plausible intervals between consecutive N beats, and the change from the one before.
SELECT record_id, r_idx / sample_rate_hz AS t, 1000 * span / sample_rate_hz AS ms,
    1000 * (span - lag(span) OVER (PARTITION BY record_id ORDER BY ann_idx)) / sample_rate_hz AS change_ms
FROM (
    SELECT *, CASE
        WHEN beat_type = 'N' AND lag(beat_type) OVER in_order = 'N'
            AND 1000 * (r_idx::HUGEINT - lag(r_idx) OVER in_order)
                BETWEEN 300 * sample_rate_hz AND 2000 * sample_rate_hz
        THEN r_idx - lag(r_idx) OVER in_order END AS span
    FROM marks JOIN record_catalog USING (record_id)
    WHERE is_beat AND sample_rate_hz > 0
    WINDOW in_order AS (PARTITION BY record_id ORDER BY ann_idx)
)
QUALIFY span IS NOT NULL
