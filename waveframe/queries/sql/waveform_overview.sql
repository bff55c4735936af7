SELECT record_id, lead_no, zoom, floor(time_s / seconds)::BIGINT AS bucket_idx, count(*) AS n_samples,
    min(voltage) AS min_voltage, max(voltage) AS max_voltage,
    arg_min(voltage, time_s) AS first_voltage, arg_max(voltage, time_s) AS last_voltage
FROM (SELECT *, unnest([0, 1, 2, 3]) AS zoom, unnest([0.125, 1, 8, 64]) AS seconds FROM clean_series)
GROUP BY ALL
