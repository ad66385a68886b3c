-- The subjects that a load into an empty study writes.
-- uses: valid_subjects
SELECT subject_id, race, sex, age, bmi, sspg_level, insulin_status, file_id FROM valid_subjects WHERE is_first
