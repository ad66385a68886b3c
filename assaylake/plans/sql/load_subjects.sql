-- uses: delivered_subjects
SELECT * EXCLUDE (file_id) FROM delivered_subjects
