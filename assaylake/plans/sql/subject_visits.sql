SELECT visit_id FROM visits WHERE subject_id = 'PU7K2LD'
