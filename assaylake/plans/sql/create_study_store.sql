WITH layouts(table_name, names) AS (
    VALUES ('subjects', ['subject_id', 'race', 'sex', 'age', 'bmi', 'sspg_level', 'insulin_status']),
        ('visits', ['visit_id', 'subject_id']),
        ('samples', ['sample_id', 'subject_id', 'visit_id']),
        ('transcriptome', ['sample_id', 'entity_id', 'abundance']),
        ('proteome', ['sample_id', 'entity_id', 'abundance']),
        ('metabolome', ['sample_id', 'entity_id', 'abundance']),
        ('annotations', ['peak_id', 'metabolite_name', 'kegg_id', 'hmdb_id', 'chemical_class', 'pathway'])
), as_text(table_name, texts) AS (
    SELECT 'subjects', [subject_id, race, sex, age::TEXT, bmi::TEXT, sspg_level::TEXT, insulin_status] FROM subjects
    UNION ALL SELECT 'visits', [visit_id, subject_id] FROM visits
    UNION ALL SELECT 'samples', [sample_id, subject_id, visit_id] FROM samples
    UNION ALL SELECT layer, [sample_id, entity_id, abundance::TEXT] FROM measurements
    UNION ALL SELECT 'annotations', [peak_id, metabolite_name, kegg_id, hmdb_id, chemical_class, pathway]
    FROM annotations
)
SELECT table_name, column_name, position,
    CASE WHEN column_name IN ('age', 'bmi', 'sspg_level', 'abundance') THEN 'double' ELSE 'string' END AS data_type,
    count(texts) AS n_rows,
    count(texts) - count(texts[position]) AS n_null,
    count(*) FILTER (texts[position] = '') AS n_empty
FROM (SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS position FROM layouts)
LEFT JOIN as_text USING (table_name)
GROUP BY table_name, column_name, position
