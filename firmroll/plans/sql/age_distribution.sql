SELECT idade_em_anos, count(*) AS establishments, count(*) FILTER (ativo) AS active,
    count(*) FILTER (NOT ativo) AS inactive, count(*) FILTER (ativo IS NULL) AS unknown_status,
    sum(count(*)) OVER (ORDER BY idade_em_anos) / sum(count(*)) OVER () AS cumulative_share
FROM gold WHERE idade_em_anos IS NOT NULL GROUP BY idade_em_anos
