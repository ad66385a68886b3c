-- uses: common_entities
SELECT layer,
    row_number() OVER (PARTITION BY layer ORDER BY round(level_variance, 12) DESC, entity_id)::INT AS position,
    entity_id, n_samples, mean_level, level_variance
FROM common_entities
WHERE n_samples >= 2
QUALIFY position <= 20
