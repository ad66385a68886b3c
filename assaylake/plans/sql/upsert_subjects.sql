-- uses: valid_subjects
WITH newest AS (
    SELECT subject_id, race, sex, age, bmi, sspg_level, insulin_status FROM valid_subjects WHERE is_newest
), different AS (
    SELECT * FROM newest EXCEPT SELECT * FROM subjects
)
SELECT *, CASE WHEN subject_id IN (SELECT subject_id FROM subjects) THEN 'updated' ELSE 'inserted' END AS action
FROM different
UNION ALL
SELECT *, 'unchanged' FROM subjects ANTI JOIN different USING (subject_id)
