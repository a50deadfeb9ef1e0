SELECT * EXCLUDE (cnpj_completo, data_abertura, idade_em_anos, ativo) FROM gold
