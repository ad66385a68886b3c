SELECT subject_id, 'sex' AS column_name,
    CASE WHEN regexp_full_match(sex, ' *[FMfm] *') THEN 'misspelled_code' ELSE 'unknown_code' END AS problem
FROM subjects
WHERE sex NOT IN ('F', 'M')
UNION ALL
SELECT subject_id, 'insulin_status',
    CASE WHEN regexp_full_match(insulin_status, ' *[Ii][RSrs] *') THEN 'misspelled_code' ELSE 'unknown_code' END
FROM subjects
WHERE insulin_status NOT IN ('IR', 'IS')
UNION ALL SELECT subject_id, 'age', 'implausible_value' FROM subjects WHERE age NOT BETWEEN 18 AND 110
UNION ALL SELECT subject_id, 'bmi', 'implausible_value' FROM subjects WHERE bmi NOT BETWEEN 10 AND 80
UNION ALL SELECT subject_id, 'sspg_level', 'implausible_value' FROM subjects WHERE sspg_level NOT BETWEEN 20 AND 450
UNION ALL
SELECT subject_id, 'insulin_status', 'contradicts_sspg'
FROM subjects
WHERE insulin_status IN ('IR', 'IS') AND isfinite(sspg_level) AND (insulin_status = 'IR') <> (sspg_level >= 150)
