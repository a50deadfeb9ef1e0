SELECT task, date_trunc('month', inicio)::DATE AS month_start,
    count(*) AS attempts, count(*) - count(fim) AS failed,
    quantile_cont(micros / 1e6, 0.5) AS median_seconds,
    quantile_cont(micros / 1e6, 0.95) AS p95_seconds,
    avg(cpu_fim - cpu_inicio) FILTER (fim IS NOT NULL AND isfinite(cpu_fim - cpu_inicio))
        AS mean_cpu,
    max(mem_fim::HUGEINT - mem_inicio) FILTER (fim IS NOT NULL) / 1048576 AS max_memory_mb,
    sum(registros) FILTER (registros > 0 AND micros > 0)
        / (sum(micros) FILTER (registros > 0 AND micros > 0) / 1e6) AS records_per_second
FROM attempts GROUP BY task, month_start
