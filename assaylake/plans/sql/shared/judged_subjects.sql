-- Each subject line with its cleaned values, or the reason why it is invalid.
-- uses: subject_fields, numbers
SELECT file_id, line_no, line, exported_at,
    f[1] AS subject_id, nullif(f[2], 'unknown') AS race, f[3] AS sex,
    a.value AS age, b.value AS bmi, s.value AS sspg_level, nullif(f[7], 'Unknown') AS insulin_status,
    CASE
        WHEN len(f) <> 7 THEN 'field_count'
        WHEN (f[4] <> 'NA' AND a.token IS NULL) OR (f[5] <> 'NA' AND b.token IS NULL)
            OR (f[6] <> 'NA' AND s.token IS NULL) THEN 'bad_number'
    END AS reason
FROM subject_fields
LEFT JOIN numbers a ON a.token = f[4]
LEFT JOIN numbers b ON b.token = f[5]
LEFT JOIN numbers s ON s.token = f[6]
