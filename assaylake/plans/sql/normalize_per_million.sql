-- uses: amounts
SELECT *, 1e6 * amount / nullif(sum(amount) OVER (PARTITION BY layer, sample_id), 0) AS per_million,
    log2(1 + per_million) AS log_per_million
FROM amounts
