-- uses: clinical_values
WITH medians AS (
    SELECT layer, entity_id, subject_id, list_sort(list(abundance))[(count(*) + 1) // 2] AS x
    FROM measurements JOIN samples USING (sample_id)
    WHERE isfinite(abundance)
    GROUP BY layer, entity_id, subject_id
), ranked AS (
    SELECT layer, entity_id, measure,
        rank() OVER (pairs ORDER BY x) - rank() OVER (pairs ORDER BY x DESC) AS rank_x,
        rank() OVER (pairs ORDER BY clinical_value) - rank() OVER (pairs ORDER BY clinical_value DESC) AS rank_y
    FROM medians JOIN clinical_values USING (subject_id)
    WHERE clinical_value IS NOT NULL
    WINDOW pairs AS (PARTITION BY layer, entity_id, measure)
)
SELECT layer, entity_id, measure, count(*) AS n_subjects,
    CASE WHEN max(rank_x) > 0 AND max(rank_y) > 0 THEN corr(rank_x, rank_y) END AS rho
FROM ranked
GROUP BY layer, entity_id, measure
HAVING n_subjects >= 10
