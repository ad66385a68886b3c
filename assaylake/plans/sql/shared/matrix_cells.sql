-- Every cell of the accepted matrix lines.
-- uses: judged_runs
SELECT file_id, line_no, layer, sample_id, exported_at, CAST(generate_subscripts(cells, 1) AS INT) AS position,
    unnest(labels[1:len(cells)]) AS entity_id, unnest(cells) AS cell
FROM judged_runs
WHERE reason IS NULL
