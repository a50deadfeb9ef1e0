WITH checked AS (
    SELECT cnpj_basico, cnpj_ordem, cnpj_dv, cnpj_completo,
        cnpj_basico SIMILAR TO '[0-9]{8}' AND cnpj_ordem SIMILAR TO '[0-9]{4}'
            AND cnpj_dv SIMILAR TO '[0-9]{2}' AS is_formed,
        [ascii(cnpj_completo[i]) - ascii('0') FOR i IN range(1, 13)] AS digits,
        list_inner_product(digits, [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])::BIGINT % 11 AS rest_1,
        if(rest_1 < 2, 0, 11 - rest_1) AS digit_1,
        list_inner_product(digits || [digit_1], [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])::BIGINT
            % 11 AS rest_2,
        if(rest_2 < 2, 0, 11 - rest_2) AS digit_2
    FROM gold
)
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, cnpj_completo,
    CASE WHEN cnpj_ordem IS NULL OR cnpj_dv IS NULL THEN 'incomplete'
        WHEN NOT is_formed THEN 'format'
        WHEN cnpj_dv <> concat(digit_1, digit_2) THEN 'check_digits' END AS problem,
    if(is_formed, concat(digit_1, digit_2), NULL) AS expected_dv
FROM checked WHERE problem IS NOT NULL
