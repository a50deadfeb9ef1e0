SELECT (row_number() OVER (ORDER BY count(*) DESC, cnae_fiscal_principal))::INTEGER AS position,
    cnae_fiscal_principal AS cnae, descricao, count(*) AS establishments,
    count(*) FILTER (situacao_cadastral = '02') AS active, count(*) / sum(count(*)) OVER () AS share
FROM usable LEFT JOIN activities ON activities.cnae = cnae_fiscal_principal
WHERE cnae_fiscal_principal IS NOT NULL
GROUP BY cnae_fiscal_principal, descricao
QUALIFY position <= 10
