SELECT probe_id, p.record_id, p.lead_no,
    CASE
        WHEN NOT coalesce(isfinite(p.time_s), false) THEN 'bad_time'
        WHEN t_start IS NULL THEN 'no_series'
        WHEN p.time_s NOT BETWEEN t_start AND t_end THEN 'outside'
        ELSE 'ok'
    END AS status,
    CASE WHEN status = 'ok' THEN s.voltage + slope * (p.time_s - s.time_s) END AS voltage
FROM (SELECT * FROM probe_points LEFT JOIN extents USING (record_id, lead_no)) p
ASOF LEFT JOIN clean_series s ON p.record_id = s.record_id AND p.lead_no = s.lead_no AND p.time_s >= s.time_s
