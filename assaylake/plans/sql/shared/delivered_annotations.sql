-- The annotations that a load writes.
-- uses: listed_metabolites
SELECT * REPLACE (regexp_replace(metabolite_name, '\([0-9]+\)$', '') AS metabolite_name) FROM listed_metabolites
