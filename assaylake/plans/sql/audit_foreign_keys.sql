SELECT relation, orphan_key, count(*) AS n_rows
FROM (
    SELECT 'visits_subject' AS relation, subject_id AS orphan_key FROM visits ANTI JOIN subjects USING (subject_id)
    UNION ALL SELECT 'samples_subject', subject_id FROM samples ANTI JOIN subjects USING (subject_id)
    UNION ALL SELECT 'samples_visit', visit_id FROM samples ANTI JOIN visits USING (visit_id)
    UNION ALL SELECT layer || '_sample', sample_id FROM measurements ANTI JOIN samples USING (sample_id)
    UNION ALL SELECT 'annotations_peak', peak_id
    FROM annotations ANTI JOIN measurements ON entity_id = peak_id AND layer = 'metabolome'
)
GROUP BY ALL
