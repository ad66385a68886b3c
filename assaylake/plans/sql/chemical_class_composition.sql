-- uses: amounts
WITH shares AS (
    SELECT sample_id, coalesce(chemical_class, '') AS chemical_class,
        amount / count(*) OVER (PARTITION BY sample_id, entity_id) AS part, total
    FROM (SELECT *, sum(amount) OVER (PARTITION BY sample_id) AS total FROM amounts WHERE layer = 'metabolome')
    LEFT JOIN (SELECT DISTINCT peak_id, chemical_class FROM annotations WHERE chemical_class <> '')
        ON peak_id = entity_id
)
SELECT sample_id, chemical_class, count(*) AS n_peaks, sum(part) AS amount, sum(part) / nullif(total, 0) AS fraction
FROM shares
GROUP BY sample_id, chemical_class, total
