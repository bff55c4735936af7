SELECT record_id, lead_no, sample_idx, time_s, coalesce(measured, filled) AS voltage,
    CASE WHEN measured IS NOT NULL THEN 'measured' WHEN filled IS NOT NULL THEN 'filled' ELSE 'unfilled' END AS status
FROM (
    SELECT l.record_id, l.lead_no, l.sample_idx, l.time_s, l.voltage AS measured,
        CASE WHEN l.time_s = s.time_s OR next_time - s.time_s <= 0.25
        THEN s.voltage + slope * (l.time_s - s.time_s) END AS filled
    FROM lead_samples l
    ASOF LEFT JOIN clean_series s ON l.record_id = s.record_id AND l.lead_no = s.lead_no AND l.time_s >= s.time_s
    WHERE l.time_s IS NOT NULL
)
