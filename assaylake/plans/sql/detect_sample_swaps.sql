-- uses: common_entities
WITH profiles AS (
    SELECT layer, sample_id, subject_id, entity_id, coalesce(level - mean_level, 0) AS x
    FROM assays
    JOIN samples USING (sample_id)
    LEFT JOIN common_entities USING (layer)
    LEFT JOIN levels USING (layer, sample_id, entity_id)
), compared AS (
    SELECT *, count(*) OVER rest AS n_others, avg(x) OVER rest AS y
    FROM profiles
    WINDOW rest AS (
        PARTITION BY layer, subject_id, entity_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT layer, sample_id, subject_id, n_others,
    CASE WHEN least(sum(x * x), sum(y * y)) >= 1e-18 THEN sum(x * y) / sqrt(sum(x * x) * sum(y * y)) END AS similarity,
    coalesce(similarity < 0.2, false) AS suspect
FROM compared
WHERE n_others >= 2
GROUP BY layer, sample_id, subject_id, n_others
