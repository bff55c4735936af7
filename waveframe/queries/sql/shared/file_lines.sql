-- The data lines of each record's latest file of either kind, split into fields, beside the file's header.
SELECT kind, record_id, file_id, lines[1] AS header,
    unnest(lines[2:]) AS fields, unnest(range(len(lines) - 1)) AS line_idx
FROM (
    SELECT *, [
        f FOR f IN [regexp_extract_all(l, '[^ \t\r]+') FOR l IN string_split(content, chr(10))] IF len(f) > 0
    ] AS lines
    FROM (SELECT 'signal' AS kind, * FROM signal_files UNION ALL SELECT 'annotation', * FROM annotation_files)
    QUALIFY row_number() OVER (PARTITION BY kind, record_id ORDER BY delivered_at DESC, file_id DESC) = 1
)
