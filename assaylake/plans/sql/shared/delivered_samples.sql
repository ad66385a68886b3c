-- The distinct valid sample ids, each with its first line.
-- uses: judged_runs
SELECT sample_id, split_part(sample_id, '-', 1) AS subject_id, split_part(sample_id, '-', 2) AS visit_id,
    file_id, line_no
FROM judged_runs
WHERE reason IS DISTINCT FROM 'bad_sample_id'
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY file_id, line_no) = 1
