-- uses: delivered_annotations
SELECT * EXCLUDE (file_id, line_no, exported_at) FROM delivered_annotations
