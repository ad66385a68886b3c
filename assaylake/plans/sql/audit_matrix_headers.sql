-- uses: matrix_fields
WITH headers AS (
    SELECT file_id, layer, f[2:] AS names, lag(file_id) OVER (PARTITION BY layer ORDER BY file_id) AS previous_id
    FROM matrix_fields
    WHERE line_no = 1
), named AS (
    SELECT DISTINCT file_id, previous_id, layer, unnest(names) AS entity_id FROM headers
), unknown AS (
    SELECT * FROM named ANTI JOIN measurements USING (layer, entity_id)
), kept AS (
    SELECT a.file_id FROM named a JOIN named b ON b.file_id = a.previous_id AND b.entity_id = a.entity_id
), counts AS (
    SELECT *,
        (SELECT count(*) FROM named n WHERE n.file_id = h.file_id) AS n_distinct,
        (SELECT count(*) FROM named n WHERE n.file_id = h.previous_id) AS n_previous,
        (SELECT count(*) FROM unknown n WHERE n.file_id = h.file_id) AS n_unknown,
        CASE WHEN previous_id IS NOT NULL THEN (SELECT count(*) FROM kept n WHERE n.file_id = h.file_id) END AS n_kept
    FROM headers h
)
SELECT file_id, layer, len(names) AS n_labels, n_distinct, n_unknown,
    n_distinct - n_kept AS n_gained, n_previous - n_kept AS n_lost
FROM counts
