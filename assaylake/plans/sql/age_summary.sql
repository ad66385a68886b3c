SELECT min(age) AS min_age, max(age) AS max_age, avg(age) AS avg_age FROM subjects WHERE NOT isnan(age)
