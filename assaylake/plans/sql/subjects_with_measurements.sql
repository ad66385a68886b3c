SELECT subject_id
FROM subjects
WHERE insulin_status = 'IR' AND subject_id IN (
    SELECT subject_id FROM samples WHERE sample_id IN (SELECT sample_id FROM measurements WHERE layer = 'metabolome')
)
