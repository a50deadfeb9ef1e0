SELECT * EXCLUDE (dialect, line_no) FROM file_rows WHERE dialect = 'dsv'
