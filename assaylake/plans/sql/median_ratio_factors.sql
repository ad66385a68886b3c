-- uses: assays
WITH typical AS (
    SELECT layer, entity_id, exp(avg(ln(amount))) AS geometric_mean
    FROM amounts a
    WHERE amount > 0
    GROUP BY layer, entity_id
    HAVING 2 * count(*) >= (SELECT count(*) FROM assays s WHERE s.layer = a.layer)
)
SELECT layer, sample_id, count(geometric_mean) FILTER (amount > 0) AS n_ratios,
    median(amount / geometric_mean) FILTER (amount > 0) AS size_factor
FROM amounts LEFT JOIN typical USING (layer, entity_id)
GROUP BY ALL
