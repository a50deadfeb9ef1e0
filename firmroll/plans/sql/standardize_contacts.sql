WITH parts AS (
    SELECT *, regexp_replace(cep, '[^0-9]', '', 'g') AS cep_digits,
        if(length(cep_digits) = 7, '0' || cep_digits, cep_digits) AS code,
        ltrim(regexp_replace(ddd_1, '[^0-9]', '', 'g'), '0') AS area,
        regexp_replace(telefone_1, '[^0-9]', '', 'g') AS line,
        lower(trim(correio_eletronico, ' ')) AS address, string_split(address, '@') AS halves
    FROM usable
)
SELECT cnpj_basico, cnpj_ordem, cnpj_dv,
    nullif(upper(trim(regexp_replace(nome_fantasia, '[ \x{A0}]+', ' ', 'g'), ' ')), '')
        AS trade_name,
    if(length(code) = 8 AND code <> '00000000', code, NULL) AS postal_code,
    if(length(area) = 2 AND length(line) IN (8, 9) AND ltrim(line, '0') <> '', area || line, NULL)
        AS phone,
    if(NOT contains(address, ' ') AND len(halves) = 2 AND halves[1] <> ''
        AND contains(halves[2], '.'), address, NULL) AS email
FROM parts
