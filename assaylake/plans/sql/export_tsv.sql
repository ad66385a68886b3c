SELECT subject_id, age, bmi, sspg_level FROM subjects
