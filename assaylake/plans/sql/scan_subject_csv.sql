-- uses: subject_fields
SELECT file_id, line_no, f[1] AS subject_id, f[2] AS race, f[3] AS sex, f[4] AS age, f[5] AS bmi,
    f[6] AS sspg_level, f[7] AS insulin_status
FROM subject_fields
WHERE len(f) = 7
