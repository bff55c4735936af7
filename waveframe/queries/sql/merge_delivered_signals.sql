SELECT * FROM delivered_samples
UNION ALL
SELECT DISTINCT record_id, sample_idx, time_s, voltage_lead1, voltage_lead2, NULL::BIGINT
FROM signals ANTI JOIN delivered_samples USING (record_id)
