SELECT * FROM stream_new_reports
