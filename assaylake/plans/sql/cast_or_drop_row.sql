-- uses: valid_subjects
SELECT file_id, line_no, subject_id, race, sex, age, bmi, sspg_level, insulin_status FROM valid_subjects
