SELECT report, row_count, row_count > 0 AS has_data FROM $SQL(run_reports) r
