WITH known AS (
    SELECT * FROM accepted WHERE extracted_at::DATE <= DATE '2025-09-30'
    QUALIFY row_number() OVER (
        PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv ORDER BY extracted_at DESC, update_id DESC
    ) = 1
)
SELECT * REPLACE (floor((DATE '2025-09-30' - data_abertura) / 365)::BIGINT AS idade_em_anos)
FROM (
    SELECT * FROM gold ANTI JOIN known USING (cnpj_basico, cnpj_ordem, cnpj_dv)
    UNION ALL BY NAME
    SELECT * EXCLUDE (origin, file_name, line_no) FROM enriched SEMI JOIN known USING (update_id)
)
