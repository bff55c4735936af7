SELECT record_id, count(*) AS n_samples, any_value(n_rows) - count(*) AS n_repeats,
    max(sample_idx) - min(sample_idx) + 1 - count(*) AS n_lost,
    count(*) - count(time_s) AS n_bad_time,
    count(*) - count(voltage_lead1) AS n_bad_lead1,
    count(*) - count(voltage_lead2) AS n_bad_lead2,
    count(*) FILTER (time_s <= previous) AS n_time_not_rising,
    n_lost + n_bad_time + n_bad_lead1 + n_bad_lead2 + n_time_not_rising = 0 AS ok
FROM (SELECT *, lag(time_s IGNORE NULLS) OVER (PARTITION BY record_id ORDER BY sample_idx) AS previous FROM samples)
JOIN (SELECT record_id, count(*) AS n_rows FROM signals GROUP BY ALL) USING (record_id)
GROUP BY record_id
