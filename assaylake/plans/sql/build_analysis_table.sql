SELECT layer, sample_id, entity_id, abundance, subject_id, visit_id, race, sex, age, bmi, sspg_level, insulin_status
FROM measurements JOIN samples USING (sample_id) JOIN subjects USING (subject_id)
