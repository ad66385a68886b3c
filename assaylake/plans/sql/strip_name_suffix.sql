-- uses: listed_metabolites
SELECT listed_name, regexp_replace(listed_name, '\([0-9]+\)$', '') AS metabolite_name
FROM (SELECT DISTINCT metabolite_name AS listed_name FROM listed_metabolites)
