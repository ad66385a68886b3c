SELECT layer, subject_id, entity_id, max(x) AS max_abundance,
    first(visit_id ORDER BY x DESC, visit_id) FILTER (x IS NOT NULL) AS visit_id,
    count(DISTINCT sample_id) AS n_samples
FROM (SELECT *, CASE WHEN NOT isnan(abundance) THEN abundance END AS x FROM measurements)
JOIN samples USING (sample_id)
GROUP BY layer, subject_id, entity_id
