-- uses: judged_runs
SELECT file_id, line_no, layer, sample_id,
    split_part(sample_id, '-', 1) AS subject_id, split_part(sample_id, '-', 2) AS visit_id
FROM judged_runs
WHERE reason IS DISTINCT FROM 'bad_sample_id'
