-- uses: subject_fields
WITH judged(table_name, goes) AS (
    SELECT 'subjects', subject_id = 'PU7K2LD' FROM subjects
    UNION ALL SELECT 'visits', subject_id = 'PU7K2LD' FROM visits
    UNION ALL SELECT 'samples', subject_id = 'PU7K2LD' FROM samples
    UNION ALL SELECT 'measurements',
        starts_with(sample_id, 'PU7K2LD-') OR sample_id IN (SELECT sample_id FROM samples WHERE subject_id = 'PU7K2LD')
    FROM measurements
    UNION ALL SELECT 'matrix_lines', line_no > 1 AND regexp_matches(line, '^ *PU7K2LD-') FROM matrix_lines
    UNION ALL SELECT 'subject_lines', f[1] = 'PU7K2LD' FROM subject_fields
    UNION ALL SELECT 'subject_lines', false FROM subject_lines WHERE line_no = 1
)
SELECT table_name, count(goes) AS n_before, count(*) FILTER (goes) AS n_removed, count(*) FILTER (NOT goes) AS n_after
FROM unnest(['subjects', 'visits', 'samples', 'measurements', 'subject_lines', 'matrix_lines']) AS copied(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
