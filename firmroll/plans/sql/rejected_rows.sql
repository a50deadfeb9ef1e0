SELECT *, concat_ws(',',
    if(cnpj_basico IS NULL, 'cnpj_basico', NULL),
    if(uf IS NULL, 'uf', NULL),
    if(municipio IS NULL, 'municipio', NULL)
) AS missing
FROM establishments WHERE missing <> ''
