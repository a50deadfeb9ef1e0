WITH dated AS (
    SELECT *,
        CASE WHEN data_inicio_atividade SIMILAR TO '[0-9]{8}' AND data_inicio_atividade >= '0001'
            THEN try_strptime(data_inicio_atividade, '%Y%m%d')::DATE END AS opened,
        CASE WHEN data_situacao_cadastral SIMILAR TO '[0-9]{8}'
                AND data_situacao_cadastral >= '0001'
            THEN try_strptime(data_situacao_cadastral, '%Y%m%d')::DATE END AS status_day
    FROM establishments
),
counts AS (
    SELECT count(*) AS total_rows,
        count(*) FILTER (cnpj_basico IS NULL OR uf IS NULL OR municipio IS NULL)
            AS missing_required,
        count(*) FILTER ((
            cnpj_basico SIMILAR TO '[0-9]{8}' AND cnpj_ordem SIMILAR TO '[0-9]{4}'
            AND cnpj_dv SIMILAR TO '[0-9]{2}'
        ) IS NOT TRUE) AS bad_identifier,
        count(*) FILTER ((situacao_cadastral IN ('01', '02', '03', '04', '08')) IS NOT TRUE)
            AS bad_status,
        count(*) FILTER (data_inicio_atividade IS NULL) AS missing_opening,
        count(*) FILTER (data_inicio_atividade IS NOT NULL AND opened IS NULL) AS bad_opening,
        count(*) FILTER (opened > DATE '2025-11-28') AS future_opening,
        count(*) FILTER (status_day < opened) AS status_before_opening,
        count(*) FILTER (cnae_fiscal_principal NOT SIMILAR TO '[0-9]{7}') AS bad_activity,
        count(*) FILTER (cep NOT SIMILAR TO '[0-9]{8}') AS bad_cep
    FROM dated
)
SELECT rule_name, failed_rows, total_rows, failed_rows / nullif(total_rows, 0) AS failed_share
FROM counts UNPIVOT (failed_rows FOR rule_name IN (COLUMNS(* EXCLUDE (total_rows))))
