SELECT record_id, sample_idx,
    printf('%02X%X%X%02X', code1 & 255, (code2 >> 8) & 15, (code1 >> 8) & 15, code2 & 255) AS frame,
    nullif(code1, -2048) / 200 AS voltage_lead1, nullif(code2, -2048) / 200 AS voltage_lead2
FROM (
    SELECT record_id, sample_idx,
        if(voltage_lead1 IS NULL, -2048, greatest(least(floor(200 * voltage_lead1 + 0.5), 2047), -2047))::INT AS code1,
        if(voltage_lead2 IS NULL, -2048, greatest(least(floor(200 * voltage_lead2 + 0.5), 2047), -2047))::INT AS code2
    FROM (
        SELECT record_id, unnest(range(min(sample_idx), max(sample_idx) + 1)) AS sample_idx
        FROM samples GROUP BY record_id
    ) LEFT JOIN samples USING (record_id, sample_idx)
)
