WITH updates AS (
    SELECT DISTINCT *, update_id IN (SELECT update_id FROM accepted) AS is_accepted
    FROM establishment_updates
)
SELECT extracted_at::DATE AS extract_day, coalesce(uf, 'NAO_INFORMADO') AS uf, count(*) AS updates,
    count(*) FILTER (NOT is_accepted) AS rejected,
    count(*) FILTER (is_accepted AND situacao_cadastral = '02') AS active,
    count(*) FILTER (received_at > extracted_at + INTERVAL 24 HOURS) AS late
FROM updates GROUP BY 1, 2
