SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, top_value))::INTEGER
        AS position,
    top_value, count(*) AS row_count,
    count(*) / (SELECT count(*) FROM establishments) AS share,
    count(*) OVER (PARTITION BY column_name) AS distinct_values
FROM establishments UNPIVOT (top_value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, top_value
QUALIFY position <= 5
