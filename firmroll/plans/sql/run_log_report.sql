WITH last_tries AS (
    SELECT * FROM attempts QUALIFY try_number = max(try_number) OVER (PARTITION BY run_id, task)
),
slots AS (
    SELECT DISTINCT run_id, unnest([1, 2, 3, 4, 5, 6]) AS stage_no FROM attempts
)
SELECT run_id, stage_no, task, inicio, fim, micros / 1e6 AS duracao_seg,
    cpu_fim - cpu_inicio AS cpu_percent, (mem_fim::HUGEINT - mem_inicio) / 1048576 AS memory_mb,
    registros AS registros_processados,
    if(registros > 0 AND micros > 0, registros / duracao_seg, NULL) AS throughput_reg_s,
    num_partitions, num_cols
FROM slots JOIN stages USING (stage_no) LEFT JOIN last_tries USING (run_id, task)
