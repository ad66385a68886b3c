-- The refused lines and the missing files.
-- uses: valid_subjects, judged_runs, annotation_fields, all_lines
SELECT source, file_id, line_no, reason, regexp_replace(line, '\r$', '') AS raw
FROM (
    SELECT 'subjects' AS source, file_id, line_no, reason, line FROM judged_subjects
    UNION ALL SELECT 'subjects', file_id, line_no, 'duplicate_key', line FROM valid_subjects WHERE NOT is_first
    UNION ALL SELECT layer, file_id, line_no, reason, line FROM judged_runs
    UNION ALL SELECT 'annotations', file_id, line_no, 'field_count', line FROM annotation_fields WHERE len(f) <> 6
)
WHERE reason IS NOT NULL
UNION ALL
SELECT source, file_id, 0, 'missing_file', file_path FROM input_files ANTI JOIN all_lines USING (file_id)
