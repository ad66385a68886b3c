-- uses: study_table_names, stored_rows
SELECT table_name, (SELECT count(*) FROM stored_rows r WHERE r.table_name = t.table_name) AS n_rows
FROM study_table_names t
