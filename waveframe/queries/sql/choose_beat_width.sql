SELECT sample_rate_hz, count(DISTINCT record_id) AS n_records, count(*) AS n_beats,
    list(rr ORDER BY rr)[(50 * count(*) + 99) // 100] AS median_rr,
    list(rr ORDER BY rr)[(99 * count(*) + 99) // 100] AS p99_rr,
    max(rr) AS max_rr, count(*) FILTER (rr > 2114) AS n_over_width
FROM timed_beats JOIN record_catalog USING (record_id)
WHERE is_beat AND rr > 0
GROUP BY sample_rate_hz
