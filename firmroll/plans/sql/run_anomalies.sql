WITH judged AS (
    SELECT *, count(*) OVER history AS durations, sum(micros) OVER history AS duration_sum,
        count(registros) OVER history AS loads, sum(registros) OVER history AS load_sum
    FROM attempts WHERE fim IS NOT NULL
    WINDOW history AS (
        PARTITION BY feed, task ORDER BY inicio, run_id, try_number
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
)
SELECT run_id, task, try_number, 'slow' AS kind, feed, micros / 1e6 AS observed,
    duration_sum / durations / 1e6 AS baseline
FROM judged WHERE durations >= 3 AND micros::HUGEINT * durations > 3 * duration_sum
UNION ALL SELECT run_id, task, try_number, 'few_records', feed, registros, load_sum / loads
FROM judged
WHERE task <> 'extract_bronze' AND loads >= 3 AND 2 * registros::HUGEINT * loads < load_sum
UNION ALL SELECT run_id, task, try_number, 'no_input', feed, 0, NULL
FROM judged WHERE task = 'extract_bronze' AND registros = 0
