WITH versions AS (
    SELECT cnpj_basico, cnpj_ordem, cnpj_dv, situacao_cadastral, extracted_at, update_id
    FROM accepted
    UNION ALL SELECT cnpj_basico, cnpj_ordem, cnpj_dv, max(situacao_cadastral), NULL, NULL
    FROM usable WHERE cnpj_ordem IS NOT NULL AND cnpj_dv IS NOT NULL GROUP BY 1, 2, 3
),
starts AS (
    SELECT * FROM versions
    QUALIFY [situacao_cadastral] IS DISTINCT FROM lag([situacao_cadastral]) OVER (
        PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv ORDER BY extracted_at NULLS FIRST, update_id
    )
)
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, (row_number() OVER history)::INTEGER AS period_no,
    situacao_cadastral, extracted_at AS valid_from, lead(extracted_at) OVER history AS valid_to
FROM starts
WINDOW history AS (
    PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv ORDER BY extracted_at NULLS FIRST, update_id
)
