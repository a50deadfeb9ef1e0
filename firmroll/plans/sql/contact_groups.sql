WITH RECURSIVE held (company, contact) AS (
    SELECT cnpj_basico, [lower(trim(correio_eletronico, ' '))] FROM usable
    WHERE contains(correio_eletronico, '@')
    UNION SELECT cnpj_basico, [ddd_1, telefone_1] FROM usable WHERE ddd_1 <> '' AND telefone_1 <> ''
),
personal AS (SELECT * FROM held QUALIFY count(*) OVER (PARTITION BY contact) <= 20),
links AS (
    SELECT DISTINCT a.company AS here, b.company AS there
    FROM personal AS a JOIN personal AS b USING (contact)
),
reached (company, origin) AS (
    SELECT cnpj_basico, cnpj_basico FROM usable
    UNION SELECT there, origin FROM reached JOIN links ON here = company WHERE origin < there
)
SELECT company AS cnpj_basico, min(origin) AS group_id,
    count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY company
