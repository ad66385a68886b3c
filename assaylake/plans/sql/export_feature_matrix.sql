-- uses: common_entities
SELECT layer, sample_id, entity_id, dense_rank() OVER (PARTITION BY layer ORDER BY entity_id)::INT AS position, amount
FROM assays JOIN common_entities USING (layer) LEFT JOIN amounts USING (layer, sample_id, entity_id)
