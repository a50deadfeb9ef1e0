SELECT data_inicio_atividade AS bad_value,
    CASE WHEN bad_value SIMILAR TO '0+' THEN 'placeholder'
        WHEN bad_value SIMILAR TO '[0-9]{8}' THEN 'impossible' ELSE 'malformed' END AS kind,
    count(*) AS row_count, min(cnpj_basico) AS first_company
FROM gold WHERE data_inicio_atividade IS NOT NULL AND data_abertura IS NULL
GROUP BY data_inicio_atividade
