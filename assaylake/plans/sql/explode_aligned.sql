-- uses: listed_metabolites
SELECT * EXCLUDE (exported_at) FROM listed_metabolites
