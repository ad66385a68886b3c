-- uses: study_table_names, stored_rows
-- uses: delivered_subjects, delivered_samples, delivered_measurements, delivered_annotations
WITH incoming(table_name, is_new) AS (
    SELECT 'subjects', subject_id NOT IN (SELECT subject_id FROM subjects) FROM delivered_subjects
    UNION ALL SELECT unnest(['samples', 'visits']), sample_id NOT IN (SELECT sample_id FROM samples)
    FROM delivered_samples
    UNION ALL SELECT layer, true FROM delivered_measurements
    UNION ALL SELECT 'annotations', true FROM delivered_annotations
), counts AS (
    SELECT table_name,
        (SELECT count(*) FROM stored_rows r WHERE r.table_name = t.table_name) AS n_before,
        (SELECT count(*) FROM incoming r WHERE r.table_name = t.table_name) AS n_incoming,
        (SELECT count(*) FROM incoming r WHERE r.table_name = t.table_name AND is_new) AS n_inserted
    FROM study_table_names t
)
SELECT *, n_before + n_inserted AS n_after FROM counts
