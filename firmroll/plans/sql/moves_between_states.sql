WITH versions AS (
    SELECT cnpj_basico, cnpj_ordem, cnpj_dv, uf, extracted_at, update_id
    FROM accepted
    UNION ALL SELECT cnpj_basico, cnpj_ordem, cnpj_dv, max(uf), NULL, NULL
    FROM usable GROUP BY 1, 2, 3
),
steps AS (
    SELECT extracted_at, lag(uf) OVER history AS old_value,
        uf AS new_value, row_number() OVER history AS version_no
    FROM versions
    WINDOW history AS (
        PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv ORDER BY extracted_at NULLS FIRST, update_id
    )
)
SELECT date_trunc('month', extracted_at)::DATE AS month_start, old_value, new_value,
    count(*) AS changes
FROM steps WHERE version_no > 1 AND old_value IS DISTINCT FROM new_value GROUP BY ALL
