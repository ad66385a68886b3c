-- uses: common_entities
WITH of_common AS (
    SELECT * FROM levels SEMI JOIN common_entities USING (layer, entity_id)
)
SELECT a.layer AS layer_a, a.entity_id AS entity_a, b.layer AS layer_b, b.entity_id AS entity_b,
    count(*) AS n_samples, corr(a.level, b.level) AS correlation
FROM of_common a JOIN of_common b USING (sample_id)
WHERE a.layer < b.layer OR (a.layer = b.layer AND a.entity_id < b.entity_id)
GROUP BY ALL
HAVING n_samples >= 20 AND least(stddev_samp(a.level), stddev_samp(b.level)) >= 1e-6 AND abs(correlation) >= 0.6
