-- uses: delivered_rejects
WITH verdicts AS (
    SELECT file_id,
        count(*) FILTER (line_no > 1) AS n_lines,
        count(*) FILTER (reason <> 'bad_number') AS n_fatal,
        count(*) FILTER (reason = 'bad_number') AS n_skipped,
        min(line_no) FILTER (reason <> 'bad_number') AS first_fatal_line,
        arg_min(reason, line_no) FILTER (reason <> 'bad_number') AS first_reason
    FROM all_lines LEFT JOIN delivered_rejects USING (source, file_id, line_no)
    GROUP BY file_id
)
SELECT file_id, source,
    CASE WHEN n_lines IS NULL THEN 'missing' WHEN n_fatal > 0 THEN 'failed' ELSE 'ok' END AS status,
    coalesce(n_lines, 0) AS n_lines, coalesce(n_fatal, 0) AS n_fatal, coalesce(n_skipped, 0) AS n_skipped,
    first_fatal_line, first_reason
FROM input_files LEFT JOIN verdicts USING (file_id)
