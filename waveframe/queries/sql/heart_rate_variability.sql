SELECT record_id, count(*) AS n_intervals, avg(ms) AS mean_ms, stddev_samp(ms) AS sdnn_ms,
    sqrt(avg(change_ms ** 2)) AS rmssd_ms, avg((abs(change_ms) > 50)::INT) AS pnn50
FROM normal_intervals GROUP BY record_id
