FROM (
    WITH seconds AS (
        SELECT record_id, window_idx, date_trunc('hour', started_at + to_seconds(window_idx)) AS hour_start,
            bool_or(verdict = 'good') AS usable
        FROM graded_seconds JOIN record_catalog USING (record_id)
        GROUP BY ALL
    ), beats AS (
        SELECT marks.record_id, beat_class, time_s, floor(time_s)::BIGINT AS window_idx,
            lag(time_s) OVER (PARTITION BY marks.record_id ORDER BY ann_idx) AS previous_s
        FROM marks JOIN beat_classes USING (beat_type)
        LEFT JOIN samples ON samples.record_id = marks.record_id AND sample_idx = r_idx
    ), counted AS (
        SELECT record_id, hour_start, beat_class,
            CASE WHEN time_s - previous_s >= 0.25 AND window_idx - floor(previous_s) + 1 = (
                SELECT count(*) FROM seconds AS passed
                WHERE passed.record_id = beats.record_id AND passed.usable
                    AND passed.window_idx BETWEEN floor(previous_s) AND beats.window_idx
            ) THEN time_s - previous_s END AS interval_s
        FROM beats JOIN seconds USING (record_id, window_idx)
        WHERE usable
    )
    SELECT record_id, hour_start, n_seconds, n_usable, count(beat_class) AS n_beats,
        count(*) FILTER (beat_class = 'ventricular') AS n_ventricular,
        count(*) FILTER (beat_class = 'supraventricular') AS n_supraventricular,
        60 / avg(interval_s) AS heart_rate_bpm, max(interval_s) AS longest_interval_s
    FROM (SELECT record_id, hour_start, count(*) AS n_seconds, count(*) FILTER (usable) AS n_usable FROM seconds GROUP BY ALL)
    LEFT JOIN counted USING (record_id, hour_start)
    GROUP BY ALL
)
