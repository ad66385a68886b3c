-- uses: delivered_samples
SELECT sample_id, subject_id, visit_id FROM delivered_samples
