-- uses: annotation_fields
SELECT file_id, line_no, f[1] AS peak_id, f[2] AS metabolite_name, f[3] AS kegg_id, f[4] AS hmdb_id,
    f[5] AS chemical_class, f[6] AS pathway
FROM annotation_fields
WHERE len(f) = 6
