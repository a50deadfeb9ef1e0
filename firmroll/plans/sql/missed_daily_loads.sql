WITH due AS (
    SELECT feed, unnest(generate_series(
        min(inicio)::DATE, (SELECT max(inicio)::DATE FROM stage_runs), INTERVAL 1 DAY
    ))::DATE AS day
    FROM stage_runs GROUP BY feed
),
loaded AS (SELECT feed, fim::DATE AS day FROM stage_runs WHERE task = 'load_database'),
missed AS (
    SELECT *, day - (row_number() OVER (PARTITION BY feed ORDER BY day))::INTEGER AS gap
    FROM due ANTI JOIN loaded USING (feed, day)
)
SELECT feed, min(day) AS first_day, max(day) AS last_day,
    count(DISTINCT day)::INTEGER AS missed_days, count(DISTINCT run_id) AS runs_tried,
    max(day) = (SELECT max(day) FROM due) AS ongoing
FROM missed LEFT JOIN (SELECT feed, inicio::DATE AS day, run_id FROM stage_runs) USING (feed, day)
GROUP BY feed, gap
