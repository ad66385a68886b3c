SELECT floor(age / 5) * 5 AS age_low, floor(bmi / 2) * 2 AS bmi_low, count(*) AS n_subjects
FROM subjects
WHERE isfinite(age) AND isfinite(bmi)
GROUP BY ALL
