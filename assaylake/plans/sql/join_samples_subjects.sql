SELECT subject_id, sample_id, visit_id, race, sex, age, bmi, sspg_level, insulin_status
FROM samples JOIN subjects USING (subject_id)
