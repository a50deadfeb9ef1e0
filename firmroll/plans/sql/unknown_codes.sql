WITH items AS (
    SELECT cnpj_basico, unnest(list_distinct(
        [trim(item, ' ') FOR item IN string_split(cnae_fiscal_secundaria, ',')]
    )) AS item
    FROM usable
),
findings (problem, code, company) AS (
    SELECT 'municipality', municipio, cnpj_basico
    FROM usable ANTI JOIN municipalities USING (municipio)
    UNION ALL SELECT 'state', municipio, cnpj_basico
    FROM usable JOIN municipalities USING (municipio) WHERE usable.uf <> municipalities.uf
    UNION ALL SELECT 'primary_activity', cnae_fiscal_principal, cnpj_basico
    FROM usable ANTI JOIN activities ON cnae = cnae_fiscal_principal
    WHERE cnae_fiscal_principal IS NOT NULL
    UNION ALL SELECT 'secondary_activity', item, cnpj_basico
    FROM items ANTI JOIN activities ON cnae = item WHERE item <> ''
)
SELECT problem, code, count(*) AS row_count, count(DISTINCT company) AS companies
FROM findings GROUP BY problem, code
