SELECT max(abundance) AS max_abundance
FROM measurements
WHERE layer = 'transcriptome' AND entity_id = 'TAVOX1' AND NOT isnan(abundance)
    AND sample_id IN (SELECT sample_id FROM samples WHERE subject_id = 'PU7K2LD')
