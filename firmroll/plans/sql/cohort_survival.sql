WITH marks AS (
    SELECT *, unnest([1, 2, 5, 10]) AS horizon_years FROM lifespans
    WHERE NOT is_closed OR status_day >= opened
)
SELECT year(opened)::INTEGER AS opening_year, horizon_years, count(*) AS observed,
    count(*) FILTER (NOT is_closed OR status_day > opened + 365 * horizon_years) AS survived,
    survived / observed AS survival_rate
FROM marks WHERE opened + 365 * horizon_years <= DATE '2025-05-31'
GROUP BY opening_year, horizon_years
