-- uses: series_levels
WITH centred AS (
    SELECT *, median(level) OVER (PARTITION BY layer, subject_id, entity_id) AS usual_level FROM series_levels
), spread AS (
    SELECT *, count(*) OVER series AS n, median(abs(level - usual_level)) OVER series AS d
    FROM centred
    WINDOW series AS (PARTITION BY layer, subject_id, entity_id)
)
SELECT layer, sample_id, entity_id, subject_id, level, usual_level, (level - usual_level) / (1.4826 * d) AS robust_z
FROM spread
WHERE n >= 5 AND d >= 1e-9 AND abs(robust_z) > 3.5
