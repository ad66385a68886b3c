-- The samples that have an amount, per layer.
-- uses: amounts
SELECT DISTINCT layer, sample_id FROM amounts
