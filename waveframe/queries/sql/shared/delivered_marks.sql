-- The rows of the latest annotation files.
SELECT record_id, line_idx AS ann_idx,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]{1,18}') THEN try_cast(f[1] AS BIGINT) END AS r_idx,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]{1,18}') THEN try_cast(f[2] AS BIGINT) END AS rr,
    nullif(f[3], 'NaN') AS beat_duration, nullif(f[4], 'NaN') AS beat_type
FROM (
    SELECT *, [
        fields[list_position(header, wanted)] FOR wanted IN ['R_TimeIndex', 'RR_interval', 'BeatDuration', 'BeatType']
    ] AS f
    FROM file_lines
    WHERE kind = 'annotation' AND list_has_all(header, ['R_TimeIndex', 'RR_interval', 'BeatDuration', 'BeatType'])
)
