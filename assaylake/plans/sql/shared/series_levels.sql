-- The levels of registered samples, with their subject and visit.
-- uses: levels
SELECT * FROM levels JOIN samples USING (sample_id)
