-- uses: delivered_measurements
SELECT * EXCLUDE (exported_at) FROM delivered_measurements
