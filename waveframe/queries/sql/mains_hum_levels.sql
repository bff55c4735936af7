SELECT record_id, lead_no, window_idx, count(*) AS n_samples,
    2 * sqrt(avg(v * cos(2 * pi() * 50 * time_s)) ** 2 + avg(v * sin(2 * pi() * 50 * time_s)) ** 2) AS hum_50,
    2 * sqrt(avg(v * cos(2 * pi() * 60 * time_s)) ** 2 + avg(v * sin(2 * pi() * 60 * time_s)) ** 2) AS hum_60
FROM (
    SELECT *, floor(time_s / 10)::BIGINT AS window_idx,
        voltage - avg(voltage) OVER (PARTITION BY record_id, lead_no, window_idx) AS v
    FROM clean_series
)
GROUP BY ALL
