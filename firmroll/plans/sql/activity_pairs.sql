WITH singles AS (SELECT unnest(codes) AS code, codes FROM coded),
totals AS (SELECT code, count(*) AS n FROM singles GROUP BY code),
pairs AS (
    SELECT code AS cnae_a, cnae_b, count(*) AS together
    FROM (SELECT code, unnest(codes) AS cnae_b FROM singles) WHERE code < cnae_b GROUP BY ALL
)
SELECT pairs.*, a.n AS rows_a, b.n AS rows_b,
    together * (SELECT count(*) FROM coded WHERE len(codes) > 0) / (a.n * b.n) AS lift
FROM pairs JOIN totals AS a ON a.code = cnae_a JOIN totals AS b ON b.code = cnae_b
