WITH gold_columns (column_name, position, type_name) AS (
    SELECT *, 'string' FROM raw_columns
    UNION ALL VALUES ('cnpj_completo', 31, 'string'), ('data_abertura', 32, 'date'),
        ('idade_em_anos', 33, 'bigint'), ('ativo', 34, 'boolean')
),
sizes AS (
    SELECT column_name, count(*) AS non_null, sum(strlen(cell)) AS bytes
    FROM (SELECT COLUMNS(*)::VARCHAR FROM gold) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
),
ages AS (
    SELECT 'idade_em_anos' AS column_name, count(idade_em_anos) AS value_count,
        avg(idade_em_anos) AS mean, stddev_samp(idade_em_anos) AS stddev,
        min(idade_em_anos)::DOUBLE AS min_value, max(idade_em_anos)::DOUBLE AS max_value
    FROM gold
)
SELECT column_name, position, type_name,
    (SELECT count(*) FROM usable) - coalesce(non_null, 0) AS null_count,
    coalesce(bytes, 0)::BIGINT AS size_bytes,
    (SELECT count(*) FROM usable) AS total_rows, 34 AS total_columns,
    sum(size_bytes) OVER () / 1048576 AS dataset_mib,
    ages.* EXCLUDE (column_name)
FROM gold_columns LEFT JOIN sizes USING (column_name) LEFT JOIN ages USING (column_name)
