-- uses: delivered_measurements
SELECT layer, sample_id, entity_id, abundance FROM delivered_measurements
