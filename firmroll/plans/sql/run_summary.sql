WITH marked AS (
    SELECT *,
        fim IS NOT NULL AND try_number = max(try_number) OVER (PARTITION BY run_id, task) AS is_done
    FROM attempts JOIN stages USING (task)
),
runs AS (
    SELECT run_id, count(*) AS attempts, count(*) - count(fim) AS failed_attempts,
        min(inicio) AS started, (epoch_us(max(fim)) - epoch_us(started)) / 1e6 AS wall_seconds,
        sum(micros) / 1e6 AS busy_seconds,
        first(task ORDER BY micros DESC, stage_no) FILTER (fim IS NOT NULL) AS slowest_task,
        coalesce(list(stage_no) FILTER (is_done), []) AS done
    FROM marked GROUP BY run_id
)
SELECT * EXCLUDE (done),
    (SELECT arg_min(task, stage_no) FROM stages WHERE NOT list_contains(done, stage_no))
        AS restart_task
FROM runs
