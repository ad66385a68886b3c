SELECT age, bmi FROM subjects WHERE NOT isnan(age) AND NOT isnan(bmi)
