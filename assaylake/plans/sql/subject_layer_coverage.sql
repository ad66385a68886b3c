SELECT subject_id, insulin_status, count(sample_id) AS n_samples,
    count(*) FILTER (list_contains(layers, 'transcriptome')) AS n_transcriptome,
    count(*) FILTER (list_contains(layers, 'proteome')) AS n_proteome,
    count(*) FILTER (list_contains(layers, 'metabolome')) AS n_metabolome,
    count(*) FILTER (len(layers) = 3) AS n_complete,
    count(sample_id) - count(layers) AS n_unmeasured
FROM subjects
LEFT JOIN samples USING (subject_id)
LEFT JOIN (SELECT sample_id, list(DISTINCT layer) AS layers FROM measurements GROUP BY ALL) USING (sample_id)
GROUP BY subject_id, insulin_status
