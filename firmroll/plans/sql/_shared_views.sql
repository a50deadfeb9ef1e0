-- Views that the statements in this folder and in streaming/sql build on.
WITH usable AS NOT MATERIALIZED (
    SELECT * FROM establishments
    WHERE cnpj_basico IS NOT NULL AND uf IS NOT NULL AND municipio IS NOT NULL
),
accepted AS (
    SELECT DISTINCT * FROM establishment_updates
    WHERE cnpj_basico || cnpj_ordem || cnpj_dv || uf || municipio IS NOT NULL
),
latest AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (
        PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv ORDER BY extracted_at DESC, update_id DESC
    ) = 1
),
untouched AS (
    SELECT * FROM usable ANTI JOIN latest USING (cnpj_basico, cnpj_ordem, cnpj_dv)
),
-- In ISO-8859-1 each byte is its own code point.
text_lines AS NOT MATERIALIZED (
    SELECT file_name, line_no, coalesce(array_to_string(
        [chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(line_bytes), '..')], ''
    ), '') AS line
    FROM bronze_lines
),
csv_lines AS NOT MATERIALIZED (
    SELECT *, [
        nullif(CASE
            WHEN regexp_full_match(field, '"([^"\\]|\\.)*"') THEN replace(field[2:-2], '\"', '"')
            WHEN regexp_full_match(field, '"([^"\\]|\\.)*') THEN replace(field[2:], '\"', '"')
            ELSE field
        END, '')
        FOR field IN regexp_extract_all(
            ',' || line, ',("(?:[^"\\]|\\.|"")*"?[^,]*|[^,]*)', 1
        )
    ] AS f
    FROM text_lines
    WHERE ends_with(file_name, '.csv') AND NOT regexp_full_match(line, '[ \t]*')
),
dsv_records AS NOT MATERIALIZED (
    SELECT file_name, [
        nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(';' || record, ';("(?:[^"]|"")*"|[^;]*)', 1)
    ] AS f
    FROM (
        SELECT file_name, unnest(regexp_extract_all(
            string_agg(line, chr(10) ORDER BY line_no), '(?:"[^"]*"|[^"\n])+'
        )) AS record
        FROM text_lines WHERE ends_with(file_name, '.dsv') GROUP BY file_name
    )
),
file_rows AS NOT MATERIALIZED (
    SELECT dialect, file_name, line_no,
        f[1] AS cnpj_basico, f[2] AS cnpj_ordem, f[3] AS cnpj_dv,
        f[4] AS identificador_matriz_filial, f[5] AS nome_fantasia, f[6] AS situacao_cadastral,
        f[7] AS data_situacao_cadastral, f[8] AS motivo_situacao_cadastral,
        f[9] AS nome_cidade_exterior, f[10] AS pais, f[11] AS data_inicio_atividade,
        f[12] AS cnae_fiscal_principal, f[13] AS cnae_fiscal_secundaria, f[14] AS tipo_logradouro,
        f[15] AS logradouro, f[16] AS numero, f[17] AS complemento, f[18] AS bairro, f[19] AS cep,
        f[20] AS uf, f[21] AS municipio, f[22] AS ddd_1, f[23] AS telefone_1, f[24] AS ddd_2,
        f[25] AS telefone_2, f[26] AS ddd_fax, f[27] AS fax, f[28] AS correio_eletronico,
        f[29] AS situacao_especial, f[30] AS data_situacao_especial
    FROM (
        SELECT 'csv' AS dialect, file_name, line_no, f FROM csv_lines
        UNION ALL BY NAME SELECT 'dsv' AS dialect, * FROM dsv_records
    )
),
bronze AS (
    SELECT * EXCLUDE (dialect, file_name, line_no) FROM file_rows WHERE dialect = 'csv'
),
enriched AS NOT MATERIALIZED (
    SELECT * REPLACE (
            coalesce(nome_fantasia, 'SEM_NOME') AS nome_fantasia,
            coalesce(nome_cidade_exterior, 'NAO_INFORMADO') AS nome_cidade_exterior,
            coalesce(pais, 'BRASIL') AS pais,
            coalesce(cnae_fiscal_secundaria, 'NAO_INFORMADO') AS cnae_fiscal_secundaria,
            coalesce(tipo_logradouro, 'NAO_INFORMADO') AS tipo_logradouro,
            coalesce(complemento, 'NAO_INFORMADO') AS complemento,
            coalesce(cep, 'NAO_INFORMADO') AS cep,
            coalesce(ddd_1, 'NAO_INFORMADO') AS ddd_1,
            coalesce(ddd_2, 'NAO_INFORMADO') AS ddd_2,
            coalesce(telefone_2, 'NAO_INFORMADO') AS telefone_2,
            coalesce(ddd_fax, 'NAO_INFORMADO') AS ddd_fax,
            coalesce(fax, 'NAO_INFORMADO') AS fax,
            coalesce(correio_eletronico, 'NAO_INFORMADO') AS correio_eletronico,
            coalesce(situacao_especial, 'NAO_INFORMADO') AS situacao_especial,
            coalesce(data_situacao_especial, 'NAO_INFORMADO') AS data_situacao_especial
        ),
        concat(cnpj_basico, cnpj_ordem, cnpj_dv) AS cnpj_completo,
        CASE WHEN data_inicio_atividade SIMILAR TO '[0-9]{8}' AND data_inicio_atividade >= '0001'
            THEN try_strptime(data_inicio_atividade, '%Y%m%d')::DATE END AS data_abertura,
        floor((DATE '2025-11-28' - data_abertura) / 365)::BIGINT AS idade_em_anos,
        situacao_cadastral = '02' AS ativo
    FROM (
        SELECT dialect AS origin, * EXCLUDE (dialect) FROM file_rows
        UNION ALL BY NAME SELECT 'extract' AS origin, * FROM establishments
        UNION ALL BY NAME
        SELECT 'update' AS origin, * EXCLUDE (extracted_at, received_at) FROM accepted
    )
    WHERE cnpj_basico IS NOT NULL AND uf IS NOT NULL AND municipio IS NOT NULL
),
gold AS NOT MATERIALIZED (
    SELECT * EXCLUDE (origin, file_name, line_no, update_id) FROM enriched WHERE origin = 'extract'
),
lifespans AS (
    SELECT uf, data_abertura AS opened, coalesce(situacao_cadastral = '08', false) AS is_closed,
        CASE WHEN data_situacao_cadastral SIMILAR TO '[0-9]{8}'
                AND data_situacao_cadastral >= '0001'
            THEN try_strptime(data_situacao_cadastral, '%Y%m%d')::DATE END AS status_day
    FROM gold WHERE data_abertura IS NOT NULL
),
coded AS NOT MATERIALIZED (
    SELECT *, list_distinct([
        code FOR code IN [cnae_fiscal_principal]
            || [trim(item, ' ') FOR item IN string_split(cnae_fiscal_secundaria, ',')]
        IF code SIMILAR TO '[0-9]{7}'
    ]) AS codes
    FROM gold
),
raw_columns AS (
    SELECT column_name, (row_number() OVER ())::INTEGER AS position FROM (DESCRIBE establishments)
),
attempts AS (
    SELECT DISTINCT *, epoch_us(fim) - epoch_us(inicio) AS micros FROM stage_runs
),
stages (stage_no, task) AS (
    VALUES (1, 'extract_bronze'), (2, 'analisar_qualidade'), (3, 'limpar_dados'),
        (4, 'transformar_dados'), (5, 'gerar_estatisticas'), (6, 'load_database')
)
