-- uses: levels
SELECT entity_id, count(*) AS n_samples,
    CASE WHEN least(stddev_samp(t.level), stddev_samp(p.level)) >= 1e-6 THEN corr(p.level, t.level) END AS correlation,
    CASE WHEN correlation IS NOT NULL THEN regr_slope(p.level, t.level) END AS slope
FROM levels t JOIN levels p USING (sample_id, entity_id)
WHERE t.layer = 'transcriptome' AND p.layer = 'proteome'
GROUP BY entity_id
HAVING n_samples >= 10
