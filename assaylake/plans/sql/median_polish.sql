-- uses: levels
WITH RECURSIVE polish(sweep, layer, sample_id, entity_id, level, entity_effect, sample_effect) AS (
    SELECT 0, layer, sample_id, entity_id, level, 0::DOUBLE, 0::DOUBLE FROM levels
    UNION ALL
    SELECT *, median(level - effect) OVER (PARTITION BY layer, sample_id)
    FROM (
        SELECT sweep + 1, layer, sample_id, entity_id, level,
            median(level - sample_effect) OVER (PARTITION BY layer, entity_id) AS effect
        FROM polish
        WHERE sweep < 5
    )
)
SELECT layer, 'sample' AS kind, sample_id AS member_id, count(*) AS n_levels, any_value(sample_effect) AS effect
FROM polish WHERE sweep = 5 GROUP BY ALL
UNION ALL
SELECT layer, 'entity', entity_id, count(*), any_value(entity_effect) FROM polish WHERE sweep = 5 GROUP BY ALL
