SELECT m.record_id, lead_no, ann_idx, beat_type, count(voltage) AS n_finite,
    min(voltage) AS min_voltage, max(voltage) AS max_voltage, sqrt(avg(voltage ** 2)) AS voltage_rms
FROM marks m JOIN lead_samples s ON m.record_id = s.record_id AND sample_idx > r_idx AND sample_idx <= r_idx + rr
GROUP BY m.record_id, lead_no, ann_idx, beat_type, rr HAVING count(*) = rr
