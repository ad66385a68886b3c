SELECT layer, sample_id, sum(n)::BIGINT AS n_rows, count(*) AS n_entities, count(*) FILTER (n > 1) AS n_repeated,
    count(*) FILTER (n_values > 1) AS n_conflicting,
    CASE WHEN n_conflicting > 0 THEN 'run_again' WHEN min(n) > 1 THEN 'loaded_twice' ELSE 'stray_copies' END AS kind
FROM (
    SELECT layer, sample_id, count(*) AS n, count(DISTINCT abundance) FILTER (isfinite(abundance)) AS n_values
    FROM measurements
    GROUP BY layer, sample_id, entity_id
)
GROUP BY layer, sample_id
HAVING max(n) > 1
