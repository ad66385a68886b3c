-- One row per name in a valid annotation line, with the name as written.
-- uses: annotation_fields
SELECT file_id, line_no, exported_at, f[1] AS peak_id, string_split(f[2], '|')[i] AS metabolite_name,
    coalesce(string_split(f[3], '|')[i], '') AS kegg_id, coalesce(string_split(f[4], '|')[i], '') AS hmdb_id,
    f[5] AS chemical_class, f[6] AS pathway
FROM (SELECT *, generate_subscripts(string_split(f[2], '|'), 1) AS i FROM annotation_fields WHERE len(f) = 6)
