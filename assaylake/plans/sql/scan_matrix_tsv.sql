-- uses: judged_runs
SELECT file_id, line_no, layer, sample_id, len(cells)::INT AS n_cells, len(labels)::INT AS n_labels, reason
FROM judged_runs
