SELECT record_id, window_idx, n_intervals, sum(p) FILTER (k <= 44) AS lf_power, sum(p) FILTER (k >= 45) AS hf_power
FROM (
    SELECT record_id, window_idx, k, count(*) AS n_intervals,
        2 * (avg(x * cos(2 * pi() * k * t / 300)) ** 2 + avg(x * sin(2 * pi() * k * t / 300)) ** 2) AS p
    FROM (
        SELECT *, floor(t / 300)::BIGINT AS window_idx, ms - avg(ms) OVER (PARTITION BY record_id, window_idx) AS x,
            unnest(generate_series(12, 120)) AS k
        FROM normal_intervals
    )
    GROUP BY ALL
)
WHERE n_intervals >= 4
GROUP BY ALL
