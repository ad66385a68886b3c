-- uses: delivered_measurements
SELECT sample_id, entity_id, abundance FROM delivered_measurements WHERE layer = 'metabolome'
