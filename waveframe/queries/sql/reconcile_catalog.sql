SELECT record_id, coalesce(s.n, 0) AS n_samples, coalesce(a.n, 0) AS n_annotations,
    CASE
        WHEN started_at IS NULL THEN 'uncatalogued'
        WHEN n_samples = 0 THEN 'no_signal'
        WHEN n_annotations = 0 THEN 'no_annotations'
        WHEN n_annotations = 1 THEN 'no_beats'
        ELSE 'ready'
    END AS status
FROM record_catalog
FULL JOIN (SELECT record_id, count(*) AS n FROM samples GROUP BY ALL) s USING (record_id)
FULL JOIN (SELECT record_id, count(*) AS n FROM marks GROUP BY ALL) a USING (record_id)
