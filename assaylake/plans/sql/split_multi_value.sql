-- uses: scan_annotation_csv
SELECT file_id, line_no, field, generate_subscripts(string_split(items, '|'), 1)::INT AS position,
    unnest(string_split(items, '|')) AS item
FROM scan_annotation_csv UNPIVOT (items FOR field IN (metabolite_name, kegg_id, hmdb_id))
