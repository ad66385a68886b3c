-- uses: judged_runs
SELECT file_id, line_no, layer, sample_id FROM judged_runs
