SELECT uf, count(*) AS count, (row_number() OVER (ORDER BY count(*) DESC, uf))::INTEGER AS position
FROM usable GROUP BY uf
