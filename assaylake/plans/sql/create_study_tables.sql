-- uses: study_table_names
SELECT table_name, CASE WHEN table_name = 'subjects' THEN (SELECT count(*) FROM subjects) ELSE 0 END AS n_rows
FROM study_table_names
