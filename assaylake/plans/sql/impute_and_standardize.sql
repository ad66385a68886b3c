-- uses: common_entities
WITH floors AS (
    SELECT layer, entity_id, coalesce(min(amount) FILTER (amount > 0) / 2, 0) AS stand_in FROM amounts GROUP BY ALL
), filled AS (
    SELECT layer, sample_id, entity_id, amount IS NULL AS imputed, log2(1 + coalesce(amount, stand_in)) AS level
    FROM assays
    JOIN common_entities USING (layer)
    JOIN floors USING (layer, entity_id)
    LEFT JOIN amounts USING (layer, sample_id, entity_id)
)
SELECT *,
    CASE WHEN stddev_samp(level) OVER entity >= 1e-9
        THEN (level - avg(level) OVER entity) / stddev_samp(level) OVER entity END AS z_score
FROM filled
WINDOW entity AS (PARTITION BY layer, entity_id)
