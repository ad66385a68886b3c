-- uses: matrix_cells, numbers
WITH of_lines AS (
    SELECT file_id, count(*) AS n_accepted, sum(len(labels) - len(cells))::BIGINT AS n_absent
    FROM judged_runs
    WHERE reason IS NULL
    GROUP BY file_id
), of_cells AS (
    SELECT file_id,
        count(*) FILTER (isfinite(value)) AS n_finite,
        count(*) FILTER (isinf(value)) AS n_infinite,
        count(token) - count(value) AS n_nan,
        count(*) FILTER (cell IN ('NA', '')) AS n_missing,
        count(*) FILTER (token IS NULL AND cell NOT IN ('NA', '')) AS n_junk
    FROM matrix_cells LEFT JOIN numbers ON token = cell
    GROUP BY file_id
)
SELECT file_id, layer, coalesce(n_accepted, 0) AS n_accepted, coalesce(n_finite, 0) AS n_finite,
    coalesce(n_infinite, 0) AS n_infinite, coalesce(n_nan, 0) AS n_nan, coalesce(n_missing, 0) AS n_missing,
    coalesce(n_junk, 0) AS n_junk, coalesce(n_absent, 0) AS n_absent
FROM (SELECT DISTINCT file_id, layer FROM matrix_lines)
LEFT JOIN of_lines USING (file_id)
LEFT JOIN of_cells USING (file_id)
