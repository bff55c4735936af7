-- The distinct rows of signals, with null for every value that is not finite.
SELECT DISTINCT record_id, sample_idx, received_at,
    CASE WHEN isfinite(time_s) THEN time_s END AS time_s,
    CASE WHEN isfinite(voltage_lead1) THEN voltage_lead1 END AS voltage_lead1,
    CASE WHEN isfinite(voltage_lead2) THEN voltage_lead2 END AS voltage_lead2
FROM signals
