SELECT municipio, upper(trim(regexp_replace(logradouro, ' +', ' ', 'g'), ' ')) AS street, numero,
    count(DISTINCT cnpj_basico) AS companies, count(*) AS establishments,
    count(DISTINCT cnae_fiscal_principal) AS activities
FROM usable WHERE situacao_cadastral = '02' AND street <> '' AND numero SIMILAR TO '0*[1-9][0-9]*'
GROUP BY municipio, street, numero HAVING companies >= 2
