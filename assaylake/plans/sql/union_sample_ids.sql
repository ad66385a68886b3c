-- uses: judged_runs
SELECT DISTINCT sample_id FROM judged_runs
