SELECT record_id, 15 * (floor(r_idx / sample_rate_hz / 15)::BIGINT - back) AS window_start_s, count(*) AS n_beats,
    60 / avg(rr / sample_rate_hz) AS heart_rate_bpm, max(rr / sample_rate_hz) AS longest_rr_s
FROM (SELECT *, unnest(range(4)) AS back FROM marks JOIN record_catalog USING (record_id))
WHERE is_beat AND r_idx IS NOT NULL AND sample_rate_hz > 0 AND rr / sample_rate_hz BETWEEN 0.25 AND 10
GROUP BY ALL
