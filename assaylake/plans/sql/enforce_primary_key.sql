-- uses: valid_subjects
SELECT subject_id, file_id, line_no, is_first AS kept FROM valid_subjects
