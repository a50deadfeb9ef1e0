WITH peaks AS (
    SELECT uf, year(data_abertura)::INTEGER AS peak_year, count(*) AS peak_openings
    FROM gold WHERE data_abertura IS NOT NULL GROUP BY uf, peak_year
    QUALIFY row_number() OVER (PARTITION BY uf ORDER BY peak_openings DESC, peak_year) = 1
),
leaders AS (
    SELECT uf, cnae_fiscal_principal AS top_cnae
    FROM gold WHERE top_cnae IS NOT NULL GROUP BY uf, top_cnae
    QUALIFY row_number() OVER (PARTITION BY uf ORDER BY count(*) DESC, top_cnae) = 1
),
totals AS (
    SELECT uf, count(*) AS establishments, count(*) FILTER (ativo) AS active,
        count(*) FILTER (NOT ativo) AS inactive, count(*) FILTER (ativo IS NULL) AS unknown_status,
        avg(idade_em_anos) AS mean_age
    FROM gold GROUP BY uf
)
SELECT * FROM totals LEFT JOIN peaks USING (uf) LEFT JOIN leaders USING (uf)
