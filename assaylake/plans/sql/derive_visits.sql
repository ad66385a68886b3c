-- uses: delivered_samples
SELECT visit_id, subject_id FROM delivered_samples
