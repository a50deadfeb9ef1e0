SELECT cnpj_completo, nome_fantasia, data_abertura, ativo, records.uf, municipio, nome, cnae,
    descricao, if(cnae IS NULL, NULL, cnae IS NOT DISTINCT FROM cnae_fiscal_principal) AS is_primary
FROM (SELECT *, unnest(if(len(codes) > 0, codes, [NULL])) AS cnae FROM coded) records
LEFT JOIN municipalities USING (municipio)
LEFT JOIN activities USING (cnae)
