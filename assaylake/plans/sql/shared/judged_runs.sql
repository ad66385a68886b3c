-- Each matrix line with its cells and its header's labels, or the reason why it is refused.
-- uses: matrix_fields
SELECT r.file_id, r.line_no, r.layer, r.line, r.exported_at, r.received_at,
    r.f[1] AS sample_id, r.f[2:] AS cells, h.f[2:] AS labels,
    CASE
        WHEN NOT regexp_full_match(r.f[1], '[^-]*-[^-]*') THEN 'bad_sample_id'
        WHEN len(r.f) > len(h.f) THEN 'too_many_cells'
    END AS reason
FROM matrix_fields r JOIN matrix_fields h ON h.file_id = r.file_id AND h.line_no = 1
WHERE r.line_no > 1
