-- Each subject once per measure, with the value if it is finite.
SELECT subject_id, race, sex, insulin_status, measure, CASE WHEN isfinite(raw) THEN raw END AS clinical_value
FROM (
    SELECT *, unnest(['age', 'bmi', 'sspg_level']) AS measure, unnest([age, bmi, sspg_level]) AS raw FROM subjects
)
