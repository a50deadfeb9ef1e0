WITH base AS (
    SELECT column_name, count(*) AS base_rows, count(*) FILTER (cell IS NULL) AS base_nulls
    FROM establishments UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
),
monthly AS (
    SELECT date_trunc('month', extracted_at)::DATE AS month_start, column_name,
        count(*) AS updates, count(*) FILTER (cell IS NULL) AS null_count
    FROM (SELECT DISTINCT * FROM establishment_updates) UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (update_id, extracted_at, received_at)))
    )
    GROUP BY ALL
)
SELECT monthly.*, null_count / updates AS null_share, base_nulls / base_rows AS base_share,
    abs(null_count * base_rows - base_nulls * updates) * 10 > updates * base_rows AS drifted
FROM monthly LEFT JOIN base USING (column_name)
