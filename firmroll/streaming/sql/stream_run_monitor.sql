WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY feed, task ORDER BY inicio, run_id, try_number) AS n
    FROM attempts
)
SELECT feed, task, count(*) AS attempts, count(*) - count(fim) AS failed,
    last(run_id ORDER BY n) AS last_run_id,
    last(fim ORDER BY n) FILTER (fim IS NOT NULL) AS last_success,
    last(registros ORDER BY n) FILTER (fim IS NOT NULL) AS last_records,
    count(*) - coalesce(max(n) FILTER (fim IS NOT NULL), 0) AS open_failures
FROM numbered GROUP BY feed, task
