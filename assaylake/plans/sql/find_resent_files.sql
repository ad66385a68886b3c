-- uses: all_lines
SELECT source, file_id, min(file_id) OVER (PARTITION BY source, content) AS original_file_id,
    len(content) - 1 AS n_lines
FROM (SELECT source, file_id, list(line ORDER BY line_no) AS content FROM all_lines GROUP BY ALL)
WHERE len(content) > 1
QUALIFY file_id > original_file_id
