WITH cells AS (
    -- The added row of nulls keeps every column in the result when the table is empty.
    FROM (
        SELECT COLUMNS(* EXCLUDE (feed, task, inicio, fim))::DOUBLE FROM stage_runs
        UNION ALL BY NAME SELECT NULL::DOUBLE AS run_id
    ) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
),
wide AS (
    SELECT column_name, count(x)::DOUBLE AS count, avg(x) AS mean,
        if(count(x) > 1 AND NOT isfinite(mean), 'NaN'::DOUBLE, stddev_samp(x) FILTER (isfinite(x)))
            AS stddev,
        min(x) AS min, max(x) AS max
    FROM cells GROUP BY column_name
)
FROM wide UNPIVOT INCLUDE NULLS (stat_value FOR statistic IN (count, mean, stddev, min, max))
