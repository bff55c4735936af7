-- The rows of the latest voltage files.
SELECT record_id, line_idx AS sample_idx,
    parsed[1] AS time_s, parsed[2] AS voltage_lead1, parsed[3] AS voltage_lead2, file_id
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(f AS DOUBLE))
        THEN try_cast(f AS DOUBLE) END
        FOR f IN [fields[list_position(header, wanted)] FOR wanted IN ['Time', 'Voltage_Lead1', 'Voltage_Lead2']]
    ] AS parsed
    FROM file_lines
    WHERE kind = 'signal' AND list_has_all(header, ['Time', 'Voltage_Lead1', 'Voltage_Lead2'])
)
