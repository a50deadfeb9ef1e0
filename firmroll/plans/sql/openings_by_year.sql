WITH years AS (
    SELECT year(data_abertura)::INTEGER AS opening_year, count(*) AS openings,
        count(*) FILTER (ativo) AS still_active
    FROM gold WHERE data_abertura IS NOT NULL GROUP BY opening_year
)
SELECT years.*, years.openings - coalesce(earlier.openings, 0) AS change_from_prior,
    row_number() OVER (ORDER BY years.openings DESC, years.opening_year) = 1 AS is_peak
FROM years LEFT JOIN years AS earlier ON earlier.opening_year = years.opening_year - 1
