SELECT file_name,
    ends_with(file_name, '.csv') AS is_csv,
    count(*) AS line_count,
    count(*) FILTER (NOT regexp_full_match(text_lines.line, '[ \t]*')) AS record_count,
    sum(length(text_lines.line) + 1)::BIGINT AS size_bytes,
    (arg_min(len(f), line_no) FILTER (f IS NOT NULL))::INTEGER AS first_width,
    first_width = 30 AS layout_ok,
    count(*) FILTER (is_csv) OVER () AS csv_files
FROM text_lines LEFT JOIN csv_lines USING (file_name, line_no)
GROUP BY file_name
