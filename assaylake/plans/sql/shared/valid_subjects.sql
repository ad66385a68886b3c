-- The valid subject lines, with whether each is its id's first and its id's newest.
-- uses: judged_subjects
SELECT *,
    row_number() OVER (PARTITION BY subject_id ORDER BY file_id, line_no) = 1 AS is_first,
    row_number() OVER (
        PARTITION BY subject_id ORDER BY exported_at DESC NULLS LAST, file_id DESC, line_no DESC
    ) = 1 AS is_newest
FROM judged_subjects
WHERE reason IS NULL
