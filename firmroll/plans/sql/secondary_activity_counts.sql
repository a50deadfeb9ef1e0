SELECT cnae, descricao, count(*) FILTER (cnae = cnae_fiscal_principal) AS as_primary,
    count(*) - as_primary AS as_secondary, count(*) FILTER (ativo) AS active
FROM (SELECT unnest(codes) AS cnae, cnae_fiscal_principal, ativo FROM coded)
LEFT JOIN activities USING (cnae)
GROUP BY cnae, descricao
