WITH events (uf, event_day, step) AS (
    SELECT uf, opened, 1 FROM lifespans
    UNION ALL SELECT uf, status_day, -1 FROM lifespans WHERE is_closed AND status_day >= opened
)
SELECT uf, date_trunc('month', event_day)::DATE AS month_start,
    count(*) FILTER (step = 1) AS openings, count(*) FILTER (step = -1) AS closures,
    (sum(sum(step)) OVER (PARTITION BY uf ORDER BY month_start))::BIGINT AS stock
FROM events GROUP BY uf, month_start
