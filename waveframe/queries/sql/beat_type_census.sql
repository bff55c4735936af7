SELECT CASE grouping(beat_class, beat_type) WHEN 0 THEN 'symbol' WHEN 1 THEN 'class' ELSE 'all' END AS grain,
    beat_class, beat_type, count(*) AS n_annotations, count(DISTINCT record_id) AS n_records,
    count(*) FILTER (fails) AS n_withheld
FROM (
    SELECT record_id, beat_type, coalesce(c.beat_class, 'non_beat') AS beat_class,
        bool_or(c.beat_class IS NULL) OVER (PARTITION BY record_id) AS fails
    FROM timed_beats LEFT JOIN beat_classes c USING (beat_type)
)
GROUP BY ROLLUP (beat_class, beat_type)
