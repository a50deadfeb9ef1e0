SELECT file_name, count(*) AS raw_rows,
    count(*) FILTER (len(f) <> 30) AS malformed_rows,
    count(*) FILTER (origin IS NULL) AS rejected_rows,
    count(origin) AS gold_rows,
    count(origin) FILTER (len(f) <> 30) AS malformed_in_gold,
    count(data_inicio_atividade) - count(data_abertura) AS unreadable_openings
FROM csv_lines
LEFT JOIN (SELECT * FROM enriched WHERE origin = 'csv') USING (file_name, line_no)
GROUP BY file_name
