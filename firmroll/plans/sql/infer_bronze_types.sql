WITH cells AS (
    SELECT unnest(range(30)) AS position, trim(unnest(f), ' ') AS cell
    FROM csv_lines WHERE len(f) = 30
)
SELECT position::INTEGER AS position,
    if(bool_and(cell SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), 'number', 'text')
        AS kind,
    count(cell) AS non_null,
    if(kind = 'number', count(*) FILTER (cell SIMILAR TO '0[0-9].*'), 0) AS leading_zeros,
    if(kind = 'number', min(try_cast(cell AS DOUBLE)), NULL) AS min_value,
    if(kind = 'number', max(try_cast(cell AS DOUBLE)), NULL) AS max_value
FROM range(30) AS positions (position) LEFT JOIN cells USING (position)
GROUP BY position
