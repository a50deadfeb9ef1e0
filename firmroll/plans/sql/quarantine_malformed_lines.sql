SELECT file_name, line_no, len(f)::INTEGER AS field_count,
    if(field_count < 30, 'short', 'long') AS reason, line AS line_text
FROM csv_lines WHERE field_count <> 30
