-- uses: delivered_samples
SELECT * FROM delivered_samples ANTI JOIN samples USING (sample_id)
