SELECT uf, count(*) AS row_count, count(DISTINCT cnpj_basico) AS companies,
    count(*) FILTER (ativo) AS active, sum(idade_em_anos)::BIGINT AS age_sum
FROM gold GROUP BY uf
