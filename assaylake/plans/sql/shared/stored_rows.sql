-- For every row of the stored study, the table that holds it.
SELECT 'subjects' AS table_name FROM subjects
UNION ALL SELECT 'visits' FROM visits
UNION ALL SELECT 'samples' FROM samples
UNION ALL SELECT layer FROM measurements
UNION ALL SELECT 'annotations' FROM annotations
