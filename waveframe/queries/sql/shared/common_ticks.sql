-- Every series at 250 ticks per second, without bridging gaps of over a quarter of a second.
SELECT record_id, lead_no, tick, tick / 250 AS time_s, voltage + slope * (tick / 250 - since) AS voltage
FROM (
    SELECT record_id, lead_no, time_s AS since, next_time, voltage, slope,
        least(next_time, time_s + 0.25) AS until,
        unnest(generate_series(floor(since * 250)::BIGINT, ceil(until * 250)::BIGINT)) AS tick
    FROM clean_series
)
WHERE tick / 250 = since OR (tick / 250 > since AND tick / 250 < next_time AND next_time - since <= 0.25)
