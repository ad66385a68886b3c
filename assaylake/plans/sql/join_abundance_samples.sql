SELECT sample_id, layer, entity_id, abundance, subject_id, visit_id FROM measurements JOIN samples USING (sample_id)
