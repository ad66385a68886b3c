-- uses: delivered_subjects, delivered_samples, delivered_measurements, delivered_annotations, delivered_rejects
SELECT file_id, source,
    (SELECT count(*) FROM delivered_subjects d WHERE d.file_id = f.file_id)
        + (SELECT count(*) FROM delivered_measurements d WHERE d.file_id = f.file_id)
        + (SELECT count(*) FROM delivered_annotations d WHERE d.file_id = f.file_id) AS n_rows,
    (SELECT count(*) FROM delivered_samples d WHERE d.file_id = f.file_id) AS n_new_samples,
    (SELECT count(*) FROM delivered_rejects d WHERE d.file_id = f.file_id) AS n_rejects
FROM input_files f
