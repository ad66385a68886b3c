-- uses: levels
WITH signals AS (
    SELECT layer, sample_id, count(level) AS n_entities, median(level) AS median_level
    FROM (SELECT DISTINCT layer, sample_id FROM measurements) LEFT JOIN levels USING (layer, sample_id)
    GROUP BY ALL
), centred AS (
    SELECT *, median_level - median(median_level) OVER (PARTITION BY layer) AS deviation FROM signals
), spread AS (
    SELECT *, median(abs(deviation)) OVER (PARTITION BY layer) AS d FROM centred
)
SELECT layer, sample_id, n_entities, median_level,
    CASE WHEN d >= 1e-9 THEN deviation / (1.4826 * d) END AS robust_z,
    CASE WHEN n_entities = 0 THEN 'failed' WHEN abs(robust_z) > 3.5 THEN 'outlier' ELSE 'ok' END AS status
FROM spread
