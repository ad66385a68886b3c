SELECT subject_id FROM subjects WHERE sex = 'F' AND bmi >= 18.5::DOUBLE AND bmi <= 24.9::DOUBLE ORDER BY 1 DESC
