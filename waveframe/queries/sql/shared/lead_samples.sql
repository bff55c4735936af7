-- Every distinct sample once per lead.
SELECT record_id, 1 AS lead_no, sample_idx, time_s, voltage_lead1 AS voltage FROM samples
UNION ALL
SELECT record_id, 2, sample_idx, time_s, voltage_lead2 FROM samples
