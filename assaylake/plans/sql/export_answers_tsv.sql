-- uses: subjects_older_than, subjects_in_bmi_range, subject_visits, subjects_with_measurements
-- uses: kegg_ids_for_peaks, age_summary, frequent_pathways, max_abundance, age_bmi_pairs
SELECT 1 AS question, subject_id AS label, age AS value_1, NULL::DOUBLE AS value_2, NULL::DOUBLE AS value_3
FROM subjects_older_than
UNION ALL SELECT 2, subject_id, NULL, NULL, NULL FROM subjects_in_bmi_range
UNION ALL SELECT 3, visit_id, NULL, NULL, NULL FROM subject_visits
UNION ALL SELECT 4, subject_id, NULL, NULL, NULL FROM subjects_with_measurements
UNION ALL SELECT 5, kegg_id, NULL, NULL, NULL FROM kegg_ids_for_peaks
UNION ALL SELECT 6, NULL, min_age, max_age, avg_age FROM age_summary
UNION ALL SELECT 7, pathway, annotation_count, NULL, NULL FROM frequent_pathways
UNION ALL SELECT 8, NULL, max_abundance, NULL, NULL FROM max_abundance
UNION ALL SELECT 9, NULL, age, bmi, NULL FROM age_bmi_pairs
