SELECT state AS uf, column_name, count(*) AS row_count,
    count(*) FILTER (cell IS NULL) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    if(column_name IN (
        'nome_fantasia', 'nome_cidade_exterior', 'pais', 'cnae_fiscal_secundaria',
        'tipo_logradouro', 'complemento', 'cep', 'ddd_1', 'ddd_2', 'telefone_2', 'ddd_fax', 'fax',
        'correio_eletronico', 'situacao_especial', 'data_situacao_especial'
    ), null_count, 0) AS filled_count,
    (row_count - null_count - blank_count) / row_count AS present_share
FROM (SELECT uf AS state, * FROM usable)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (state))))
GROUP BY state, column_name
