-- uses: annotation_fields
SELECT file_id, line_no, registry, peak_id, len(names)::INT AS n_names, len(ids)::INT AS n_ids,
    len([id FOR id IN ids[len(names) + 1:] IF id <> ''])::INT AS n_lost,
    len(names[len(ids) + 1:])::INT AS n_padded
FROM (
    SELECT file_id, line_no, f[1] AS peak_id, string_split(f[2], '|') AS names, unnest(['kegg', 'hmdb']) AS registry,
        unnest([string_split(f[3], '|'), string_split(f[4], '|')]) AS ids
    FROM annotation_fields
    WHERE len(f) = 6
)
WHERE ids <> [''] AND len(ids) <> len(names)
