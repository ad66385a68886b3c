-- uses: delivered_annotations
SELECT peak_id, metabolite_name, kegg_id, hmdb_id, chemical_class, pathway, file_id
FROM delivered_annotations
QUALIFY file_id = first_value(file_id) OVER (PARTITION BY peak_id ORDER BY exported_at DESC NULLS LAST, file_id DESC)
UNION ALL
SELECT *, NULL FROM annotations ANTI JOIN delivered_annotations USING (peak_id)
