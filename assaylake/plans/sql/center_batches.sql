-- uses: delivered_measurements
SELECT *, count(*) OVER batch AS n_batch,
    CASE WHEN n_batch >= 3 THEN level - avg(level) OVER batch + avg(level) OVER entity ELSE level END AS corrected
FROM (
    SELECT layer, file_id, sample_id, entity_id, log2(1 + avg(abundance)) AS level
    FROM delivered_measurements
    WHERE isfinite(abundance) AND abundance >= 0
    GROUP BY ALL
)
WINDOW batch AS (PARTITION BY layer, file_id, entity_id), entity AS (PARTITION BY layer, entity_id)
