SELECT subject_id, age FROM subjects WHERE age > 70 AND NOT isnan(age)
