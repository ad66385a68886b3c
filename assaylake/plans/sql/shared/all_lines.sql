-- The lines of all three kinds.
SELECT layer AS source, file_id, line_no, line FROM matrix_lines
UNION ALL SELECT 'subjects', file_id, line_no, line FROM subject_lines
UNION ALL SELECT 'annotations', file_id, line_no, line FROM annotation_lines
