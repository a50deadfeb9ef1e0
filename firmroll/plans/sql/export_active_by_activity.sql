SELECT cnpj_completo, nome_fantasia, uf, municipio, logradouro, numero, complemento,
    correio_eletronico,
    if(cnae_fiscal_principal SIMILAR TO '56[0-9]{5}', 'primary', 'secondary') AS matched_by
FROM coded WHERE ativo AND list_contains([code[:2] FOR code IN codes], '56')
