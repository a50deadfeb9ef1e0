WITH counts AS (
    SELECT municipio, cnae_fiscal_principal AS cnae, count(*) AS n FROM usable
    WHERE situacao_cadastral = '02' AND cnae IS NOT NULL GROUP BY ALL
)
SELECT municipio,
    (row_number() OVER (PARTITION BY municipio ORDER BY n DESC, cnae))::INTEGER AS position,
    cnae, n AS establishments, n / sum(n) OVER (PARTITION BY municipio) AS local_share,
    local_share / (sum(n) OVER (PARTITION BY cnae) / sum(n) OVER ()) AS location_quotient
FROM counts QUALIFY position <= 3
