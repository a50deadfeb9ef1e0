"""Monitoring reports for the daily job, built from its stage attempts (``schema.ATTEMPT_SCHEMA``).

An attempt may have duplicate log entries but is always counted once.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from firmroll.functions.dates import month_start, seconds_between
from firmroll.functions.measures import count_rows, records_per_second
from firmroll.operators.skew import per_key, salted_join
from firmroll.operators.windows import Windows
from firmroll.schema import BYTES_PER_MIB, STAGES
from firmroll.sources.parquet import write_scratch

ATTEMPT_KEY = ("run_id", "task", "try_number")

# Sort order of attempts within a feed and stage.
ATTEMPT_ORDER = ("inicio", "run_id", "try_number")

# Maximum and minimum number of preceding attempts in the anomaly detection baseline.
HISTORY_LENGTH = 7
MIN_HISTORY_LENGTH = 3
SLOW_FACTOR = 3
FEW_RECORDS_DIVISOR = 2

_QUANTILES = {"median_seconds": 0.5, "p95_seconds": 0.95}

# Fits any bigint and allows sums and differences without overflow.
_EXACT_DECIMAL_TYPE = "decimal(19,0)"


def build_run_log(attempts: DataFrame) -> DataFrame:
    """Return the latest attempt's metrics per run and stage, with nulls for unattempted stages."""
    metrics = F.struct(
        "inicio",
        "fim",
        _duration_seconds().cast("double").alias("duracao_seg"),
        _cpu_percent().alias("cpu_percent"),
        _memory_mb().alias("memory_mb"),
        F.col("registros").alias("registros_processados"),
        records_per_second(F.col("registros"), _duration_seconds()).alias(
            "throughput_reg_s"
        ),
        "num_partitions",
        "num_cols",
    )
    latest_metrics = F.array(
        *(_last_attempt_value(task, F.col("measured")) for task in STAGES)
    )
    runs = (
        attempts.withColumn("measured", metrics)
        .groupBy("run_id")
        .agg(latest_metrics.alias("all"))
    )
    index = F.col("index")
    return runs.select("run_id", F.posexplode("all").alias("index", "last")).select(
        "run_id",
        (index + 1).alias("stage_no"),
        F.lit(list(STAGES))[index].alias("task"),
        "last.*",
    )


def compute_stage_progress(attempts: DataFrame) -> DataFrame:
    """Return the attempt count and the latest attempt's record count per run and started stage."""
    stage_attempts = attempts.filter(F.col("task").isin(*STAGES)).withColumn(
        "stage_no", _stage_no()
    )
    return stage_attempts.groupBy("run_id", "stage_no", "task").agg(
        F.count_distinct("try_number").cast("int").alias("attempts"),
        F.max_by("registros", "try_number").alias("registros_processados"),
    )


def summarize_runs(attempts: DataFrame) -> DataFrame:
    """Summarize each run: attempts, wall-clock and busy time, slowest stage and restart stage."""
    is_finished = F.col("fim").isNotNull()
    duration_sort_key = F.when(is_finished, F.struct(_duration_seconds(), -_stage_no()))
    unfinished_tasks = (
        F.when(~_last_attempt_value(task, is_finished).eqNullSafe(True), task)
        for task in STAGES
    )
    stage_attempts = attempts.filter(F.col("task").isin(*STAGES)).select(
        *ATTEMPT_KEY, "inicio", "fim"
    )
    return (
        stage_attempts.distinct()
        .groupBy("run_id")
        .agg(
            count_rows().alias("attempts"),
            F.count_if(~is_finished).alias("failed_attempts"),
            F.min("inicio").alias("started"),
            seconds_between(F.min("inicio"), F.max("fim"))
            .cast("double")
            .alias("wall_seconds"),
            F.sum(_duration_seconds()).cast("double").alias("busy_seconds"),
            F.max_by("task", duration_sort_key).alias("slowest_task"),
            F.coalesce(*unfinished_tasks).alias("restart_task"),
        )
    )


def compute_resource_trends(attempts: DataFrame) -> DataFrame:
    """Compute duration quantiles, CPU, memory and throughput per stage and month.

    Quantiles are exact and derived from ranks, so no task has to collect a full month of durations.
    """
    is_finished = F.col("fim").isNotNull()
    metrics = attempts.select(
        *ATTEMPT_KEY,
        month_start("inicio").alias("month_start"),
        _duration_seconds().alias("seconds"),
        F.when(
            is_finished & (F.abs(_cpu_percent()) < float("inf")), _cpu_percent()
        ).alias("cpu"),
        F.when(is_finished, _memory_mb()).alias("memory_mb"),
        "registros",
    )
    return per_key(metrics, ["task", "month_start"], _aggregate_trends)


def detect_anomalies(attempts: DataFrame) -> DataFrame:
    """Detect ``slow``, ``few_records`` and ``no_input`` anomalies among finished attempts.

    The baseline is the rolling mean of preceding attempts for the same feed and stage. Comparisons
    use decimal sums instead of means to avoid rounding errors at the threshold.
    """
    finished_attempts = attempts.filter(F.col("fim").isNotNull()).select(
        "feed",
        "task",
        *ATTEMPT_ORDER,
        _duration_seconds().alias("seconds"),
        F.col("registros").cast(_EXACT_DECIMAL_TYPE).alias("records"),
    )

    def scale_by_history(metric: str) -> Column:
        """Multiply the metric by its history length; return null if the history is too short."""
        history_count = F.col(f"{metric}_count")
        return F.when(
            history_count >= MIN_HISTORY_LENGTH,
            F.col(metric) * history_count.cast("tinyint"),
        )

    def rolling_mean(metric: str) -> Column:
        return F.try_divide(F.col(f"{metric}_sum").cast("double"), f"{metric}_count")

    def build_anomaly(
        kind: str, condition: Column, metric: str, baseline: Column
    ) -> Column:
        fields = {
            "kind": F.lit(kind),
            "observed": F.col(metric).cast("double"),
            "base": baseline,
        }
        return F.when(
            condition, F.struct(*(value.alias(name) for name, value in fields.items()))
        )

    is_extract = F.col("task") == STAGES[0]
    is_slow = scale_by_history("seconds") > F.col("seconds_sum") * SLOW_FACTOR
    is_low_volume = scale_by_history("records") * FEW_RECORDS_DIVISOR < F.col(
        "records_sum"
    )
    is_empty = F.col("records") == 0
    checks = F.array(
        build_anomaly("slow", is_slow, "seconds", rolling_mean("seconds")),
        build_anomaly(
            "few_records",
            ~is_extract & is_low_volume,
            "records",
            rolling_mean("records"),
        ),
        build_anomaly(
            "no_input", is_extract & is_empty, "records", F.lit(None).cast("double")
        ),
    )
    check_results = per_key(finished_attempts, ["feed", "task"], _with_history).select(
        "*", F.inline(checks)
    )
    return check_results.filter(F.col("kind").isNotNull()).select(
        *ATTEMPT_KEY, "kind", "feed", "observed", F.col("base").alias("baseline")
    )


def find_missed_loads(attempts: DataFrame) -> DataFrame:
    """Find each feed's gaps: maximal ranges of consecutive days its final stage did not finish.

    A feed is due daily from its first attempt up to the last attempt of any feed. Gaps are derived
    from the days that have attempts, so long gaps are never exploded into one row per day.
    """
    day, is_loaded = F.col("day"), F.col("is_loaded")
    attempt_days = attempts.select("feed", F.to_date("inicio").alias("day"), "run_id")
    last_stage = attempts.filter(F.col("task") == STAGES[-1])
    load_days = last_stage.select("feed", F.to_date("fim").alias("day"))
    events = attempt_days.unionByName(
        load_days.dropna(), allowMissingColumns=True
    ).groupBy("feed", "day")
    is_load = F.isnull("run_id")
    flags = F.bool_or(is_load).alias("is_loaded"), F.bool_or(~is_load).alias("is_tried")
    attempt_date = F.when(F.col("is_tried"), day)
    daily_status = write_scratch(
        events.agg(*flags), "days", last_due=F.max(attempt_date).cast("string")
    )

    # Each feed has at most one row per day, which bounds the size of its window partition.
    feed_window = Window.partitionBy("feed")
    last_due = F.lit(daily_status.counts["last_due"]).cast("date")
    previous_load = F.max(F.when(is_loaded, day)).over(feed_window.orderBy(day))
    lookahead_window = feed_window.orderBy(day.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_load = F.min(F.when(is_loaded, day)).over(lookahead_window)
    # Assign each day to the gap containing it or, if the day has a load, to the following gap.
    gap_bounds = daily_status.rows.select(
        "feed",
        "day",
        "is_loaded",
        F.greatest(
            F.date_add(previous_load, 1), F.min(attempt_date).over(feed_window)
        ).alias("first_day"),
        F.least(F.date_sub(next_load, 1), last_due).alias("last_day"),
    ).filter("first_day <= last_day")
    gap_attempts = salted_join(
        attempt_days, gap_bounds.filter(~is_loaded), ["feed", "day"]
    )
    gaps = gap_bounds.unionByName(gap_attempts, allowMissingColumns=True)
    return gaps.groupBy("feed", "first_day", "last_day").agg(
        (F.datediff("last_day", "first_day") + 1).alias("missed_days"),
        F.count_distinct("run_id").alias("runs_tried"),
        (F.col("last_day") == last_due).alias("ongoing"),
    )


def _aggregate_trends(rows: DataFrame, windows: Windows) -> DataFrame:
    seconds = F.col("seconds")
    sort_keys = [seconds, "run_id", "try_number"]
    ranked = windows.running_sum(
        rows.distinct(), sort_keys, seconds.isNotNull().cast("int")
    )

    def quantile(fraction: float) -> Column:
        position = (F.col("overall") - 1) * fraction
        lower, upper = (
            F.max(F.when(F.col("running") - 1 == rank, seconds.cast("double")))
            for rank in (F.floor(position), F.ceil(position))
        )
        return lower + (upper - lower) * F.max(position - F.floor(position))

    has_throughput = (F.col("registros") > 0) & (seconds > 0)
    total_records = F.sum(F.when(has_throughput, F.col("registros").cast("double")))
    return ranked.groupBy(*windows.keys).agg(
        count_rows().alias("attempts"),
        F.count_if(seconds.isNull()).alias("failed"),
        *(quantile(fraction).alias(name) for name, fraction in _QUANTILES.items()),
        F.avg("cpu").alias("mean_cpu"),
        F.max("memory_mb").alias("max_memory_mb"),
        records_per_second(total_records, F.sum(F.when(has_throughput, seconds))).alias(
            "records_per_second"
        ),
    )


def _with_history(rows: DataFrame, windows: Windows) -> DataFrame:
    def build_rolling_aggregates(window: WindowSpec) -> dict[str, Column]:
        lookback_window = window.rowsBetween(-HISTORY_LENGTH, -1)
        return {
            f"{metric}_{name}": aggregate(metric).over(lookback_window)
            for metric in ("seconds", "records")
            for name, aggregate in {"sum": F.sum, "count": F.count}.items()
        }

    return windows.look_back(
        rows.distinct(), ATTEMPT_ORDER, HISTORY_LENGTH, build_rolling_aggregates
    )


def _stage_no() -> Column:
    return F.array_position(F.lit(list(STAGES)), F.col("task")).cast("int")


def _duration_seconds() -> Column:
    return seconds_between(F.col("inicio"), F.col("fim"))


def _cpu_percent() -> Column:
    return F.col("cpu_fim") - F.col("cpu_inicio")


def _memory_mb() -> Column:
    return (F.col("mem_fim").cast(_EXACT_DECIMAL_TYPE) - F.col("mem_inicio")).cast(
        "double"
    ) / BYTES_PER_MIB


def _last_attempt_value(task: str, value: Column) -> Column:
    return F.max_by(value, F.when(F.col("task") == task, F.col("try_number")))
