-- The samples of every series, each with the one that follows it in time.
SELECT *, row_number() OVER by_time - 1 AS series_idx,
    lead(time_s) OVER by_time AS next_time, lead(voltage) OVER by_time AS next_voltage,
    coalesce((lead(voltage) OVER by_time - voltage) / (lead(time_s) OVER by_time - time_s), 0) AS slope
FROM (
    SELECT * FROM lead_samples
    WHERE time_s IS NOT NULL AND voltage IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id, lead_no, time_s ORDER BY sample_idx) = 1
)
WINDOW by_time AS (PARTITION BY record_id, lead_no ORDER BY time_s)
