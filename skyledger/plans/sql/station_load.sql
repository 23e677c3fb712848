SELECT * FROM @new_reports
