-- The seven tables.
SELECT unnest(['subjects', 'visits', 'samples', 'transcriptome', 'proteome', 'metabolome', 'annotations'])
    AS table_name
