-- The amounts on the log scale.
-- uses: amounts
SELECT layer, sample_id, entity_id, log2(1 + amount) AS level FROM amounts
