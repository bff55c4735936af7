-- The winning name of every lead that has a rule.
SELECT record_id, lead_no, arg_max(lead_name, priority) AS winner, count(DISTINCT lead_name) AS rivals
FROM lead_map GROUP BY ALL
