SELECT record_id, lead_no, sample_idx, series_idx, time_s, voltage FROM clean_series
