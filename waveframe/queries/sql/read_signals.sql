SELECT * EXCLUDE (file_id) FROM delivered_samples
