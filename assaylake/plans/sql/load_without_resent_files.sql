-- uses: study_table_names, find_resent_files
-- uses: delivered_subjects, delivered_samples, delivered_measurements, delivered_annotations
WITH delivered(table_name, file_id) AS (
    SELECT 'subjects', file_id FROM delivered_subjects
    UNION ALL SELECT unnest(['samples', 'visits']), file_id FROM delivered_samples
    UNION ALL SELECT layer, file_id FROM delivered_measurements
    UNION ALL SELECT 'annotations', file_id FROM delivered_annotations
)
SELECT table_name, count(file_id) AS n_rows
FROM study_table_names
LEFT JOIN (SELECT * FROM delivered ANTI JOIN find_resent_files USING (file_id)) USING (table_name)
GROUP BY table_name
