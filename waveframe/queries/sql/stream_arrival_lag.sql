SELECT device_model, received_at::DATE AS received_on, count(*) AS n_samples, count(*) FILTER (lag_s > 60) AS n_late,
    avg(lag_s) AS mean_lag_s, max(lag_s) AS max_lag_s
FROM (
    SELECT *, (epoch_us(received_at) - epoch_us(started_at)) / 1e6 - time_s AS lag_s
    FROM samples JOIN record_catalog USING (record_id) WHERE time_s IS NOT NULL
)
GROUP BY ALL
