-- The entities in at least half of their layer's samples.
-- uses: levels, assays
SELECT layer, entity_id, count(*) AS n_samples, avg(level) AS mean_level, var_samp(level) AS level_variance
FROM levels JOIN (SELECT layer, count(*) AS n_assays FROM assays GROUP BY layer) USING (layer)
GROUP BY layer, entity_id, n_assays
HAVING 2 * count(*) >= n_assays
