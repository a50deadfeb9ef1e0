SELECT uf, count(*) AS establishments, count(*) FILTER (situacao_cadastral = '02') AS active,
    count(update_id) AS updated
FROM (FROM untouched UNION ALL BY NAME FROM latest) GROUP BY uf
