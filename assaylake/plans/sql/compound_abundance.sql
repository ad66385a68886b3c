-- uses: amounts
WITH compounds AS (
    SELECT *, count(*) OVER (PARTITION BY peak_id) = 1 AS is_only
    FROM (SELECT DISTINCT peak_id, kegg_id FROM annotations WHERE kegg_id <> '')
)
SELECT sample_id, kegg_id, count(*) AS n_peaks, sum(a.amount) AS amount,
    coalesce(sum(a.amount) FILTER (is_only), 0) AS unambiguous_amount
FROM amounts a JOIN compounds ON peak_id = entity_id AND layer = 'metabolome'
GROUP BY sample_id, kegg_id
