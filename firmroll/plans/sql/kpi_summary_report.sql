WITH top_codes AS (
    SELECT cnae_fiscal_principal AS code, count(*) AS n FROM gold WHERE code IS NOT NULL
    GROUP BY code ORDER BY n DESC, code LIMIT 10
),
peak AS (
    SELECT year(data_abertura) AS opening_year, count(*) AS n FROM gold
    WHERE data_abertura IS NOT NULL GROUP BY opening_year ORDER BY n DESC, opening_year LIMIT 1
),
ages AS (
    SELECT sum(idade_em_anos) AS summed, count(idade_em_anos) AS n,
        sign(summed) * ((abs(summed) * 2000000 + n) // (2 * n)) AS mean_millionths
    FROM gold
),
figures AS (
    SELECT count(*) AS total_empresas,
        count(*) FILTER (ativo) AS empresas_ativas,
        count(*) FILTER (NOT ativo) AS empresas_inativas,
        count(*) FILTER (ativo IS NULL) AS empresas_sem_situacao,
        (SELECT mean_millionths::BIGINT * 0.000001 FROM ages) AS idade_media_empresas,
        (SELECT concat('[', string_agg(format('(''{}'', {})', code, n), ', ' ORDER BY n DESC, code),
            ']') FROM top_codes) AS top_10_cnae,
        (SELECT opening_year FROM peak) AS ano_com_mais_aberturas,
        (SELECT n FROM peak) AS quantidade_aberturas_no_top_ano
    FROM gold
)
FROM (SELECT COLUMNS(*)::VARCHAR FROM figures)
    UNPIVOT INCLUDE NULLS (valor FOR estatistica IN (COLUMNS(*)))
