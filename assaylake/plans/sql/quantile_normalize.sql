WITH cells AS (
    SELECT layer, sample_id, entity_id, list_sort(list(abundance))[(count(*) + 1) // 2] AS x
    FROM measurements
    WHERE isfinite(abundance)
    GROUP BY layer, sample_id, entity_id
), on_grid AS (
    SELECT layer, unnest(range(101)) AS point, unnest(curve) AS y
    FROM (SELECT layer, quantile_cont(x, [p / 100 FOR p IN range(101)]) AS curve FROM cells GROUP BY layer, sample_id)
), target AS (
    SELECT layer, point, avg(y) AS low, lead(low, 1, low) OVER (PARTITION BY layer ORDER BY point) AS high
    FROM on_grid
    GROUP BY layer, point
), placed AS (
    SELECT *, count(*) OVER (PARTITION BY layer, sample_id) AS n,
        rank() OVER (PARTITION BY layer, sample_id ORDER BY x)
            + (count(*) OVER (PARTITION BY layer, sample_id, x) - 1) / 2 AS mean_rank,
        CASE WHEN n = 1 THEN 50 ELSE 100 * (mean_rank - 1) / (n - 1) END AS place
    FROM cells
)
SELECT p.layer, sample_id, entity_id, x AS abundance, low + (high - low) * (place - point) AS normalized
FROM placed p JOIN target t ON t.layer = p.layer AND point = floor(place)
