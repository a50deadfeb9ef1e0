WITH clean AS (SELECT * EXCLUDE (cnpj_completo, data_abertura, idade_em_anos, ativo) FROM gold),
loaded (table_name, company, cells) AS (
    SELECT 'bronze', cnpj_basico, [*COLUMNS(*)] FROM bronze
    UNION ALL SELECT 'silver_raw', cnpj_basico, [*COLUMNS(*)] FROM establishments
    UNION ALL SELECT 'silver_clean', cnpj_basico, [*COLUMNS(*)] FROM clean
    UNION ALL SELECT 'gold', cnpj_basico, [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM gold)
),
published (table_name, column_count) AS (
    VALUES ('silver_raw', 30), ('silver_clean', 30), ('gold', 34)
    UNION SELECT 'bronze', 30 FROM bronze_lines WHERE ends_with(file_name, '.csv')
)
SELECT table_name, count(cells) AS row_count, column_count,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
    count(DISTINCT company) AS companies
FROM published LEFT JOIN loaded USING (table_name)
GROUP BY table_name, column_count
