"""KPIs for the gold layer: status, age, openings and top activities.

Every function aggregates its input first, so subsequent windows run over years, ages, months or
states, never over individual establishments.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmroll.functions.evaluation import evaluate_columns_once
from firmroll.functions.measures import count_rows, is_active, count_by_status, total
from firmroll.schema import STATUS

TOTAL_ROW = "total_empresas"
MEAN_AGE_ROW = "idade_media_empresas"

# Keys of the key/value summary, in output order.
SUMMARY_ROWS = (
    TOTAL_ROW,
    "empresas_ativas",
    "empresas_inativas",
    "empresas_sem_situacao",
    MEAN_AGE_ROW,
    "top_10_cnae",
    "ano_com_mais_aberturas",
    "quantidade_aberturas_no_top_ano",
)
TOP_ACTIVITIES = 10

STATUS_COUNT_COLUMNS = ("establishments", "active", "inactive", "unknown_status")


def state_counts(df: DataFrame) -> DataFrame:
    """Count rows per state."""
    return df.groupBy("uf").count()


def state_order() -> list[Column]:
    """Return sort keys that order states by descending row count, breaking ties by name."""
    return [F.desc("count"), F.asc("uf")]


def with_state_rank(counts: DataFrame) -> DataFrame:
    """Add a ``position`` rank to the output of ``state_counts``, largest state first."""
    return counts.withColumn(
        "position", F.row_number().over(Window.orderBy(*state_order()))
    )


def state_totals(gold: DataFrame) -> DataFrame:
    """Compute per-state control totals for reconciling a stored copy of the gold table."""
    return gold.groupBy("uf").agg(
        count_rows().alias("row_count"),
        F.count_distinct("cnpj_basico").alias("companies"),
        F.count_if("ativo").alias("active"),
        F.sum("idade_em_anos").alias("age_sum"),
    )


def summary(gold: DataFrame) -> DataFrame:
    """Return the national KPIs as strings, one row per key in ``SUMMARY_ROWS``."""
    # Use decimal arithmetic so that exact ties round correctly to six decimal places.
    mean_age = F.try_divide(
        *(F.col(name).cast("decimal(19,0)") for name in ("age_sum", "ages"))
    )
    code_counts = F.transform(
        "top_codes", lambda x: F.format_string("('%s', %s)", x.cnae, x.rows)
    )
    values = [
        *(F.col(name) for name in STATUS_COUNT_COLUMNS),
        F.round(mean_age, 6),
        F.concat(F.lit("["), F.array_join(code_counts, ", "), F.lit("]")),
        F.col("peak_year"),
        F.col("peak_openings"),
    ]
    formatted = _compute_metrics(gold, [], TOP_ACTIVITIES).select(
        [value.cast("string") for value in values]
    )
    return formatted.toDF(*SUMMARY_ROWS).unpivot(
        [], list(SUMMARY_ROWS), "estatistica", "valor"
    )


def summary_order() -> Column:
    """Return a sort key that puts the rows of ``summary`` in ``SUMMARY_ROWS`` order."""
    return F.array_position(F.lit(list(SUMMARY_ROWS)), F.col("estatistica"))


def summarize_by_state(gold: DataFrame) -> DataFrame:
    """Compute status counts, mean age, peak opening year and top activity per state."""
    return _compute_metrics(gold, ["uf"], 1).select(
        "uf",
        *STATUS_COUNT_COLUMNS,
        F.try_divide("age_sum", "ages").alias("mean_age"),
        "peak_year",
        "peak_openings",
        F.get("top_codes", 0)["cnae"].alias("top_cnae"),
    )


def openings_by_year(gold: DataFrame) -> DataFrame:
    """Count yearly openings and those still active, with year-over-year change and a peak flag."""
    yearly_counts = gold.groupBy(F.year("data_abertura").alias("opening_year")).agg(
        F.count("data_abertura").alias("openings"),
        F.count_if(is_active()).alias("still_active"),
    )
    prior_openings = F.sum("openings").over(
        Window.orderBy("opening_year").rangeBetween(-1, -1)
    )
    rank = F.row_number().over(Window.orderBy(F.desc("openings"), "opening_year"))
    return yearly_counts.filter(F.col("openings") > 0).withColumns(
        {
            "change_from_prior": F.col("openings")
            - F.coalesce(prior_openings, F.lit(0)),
            "is_peak": rank == 1,
        }
    )


def age_distribution(gold: DataFrame) -> DataFrame:
    """Count establishments by age and status, with the cumulative share up to each age."""
    ages = gold.select(
        STATUS, evaluate_columns_once(idade_em_anos=F.col("idade_em_anos"))
    )
    non_null_ages = ages.filter(F.col("idade_em_anos").isNotNull())
    age_window = Window.orderBy("idade_em_anos")
    total_window = age_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("establishments").over(age_window) / F.sum("establishments").over(
        total_window
    )
    return (
        non_null_ages.groupBy("idade_em_anos")
        .agg(*count_by_status())
        .withColumn("cumulative_share", share)
    )


def _compute_metrics(gold: DataFrame, by: Sequence[str], top_n: int) -> DataFrame:
    """Compute one row of KPIs per group, aggregating totals, years and codes in a single scan.

    Each task keeps only its local top years and codes before the ranking shuffle.
    """
    df = gold.withColumns(
        {"year": F.year("data_abertura"), "cnae": F.col("cnae_fiscal_principal")}
    )
    aggregated = df.groupingSets(
        [by, [*by, "year"], [*by, "cnae"]], *by, "year", "cnae"
    ).agg(
        (F.grouping("year") == 0).alias("per_year"),
        (F.grouping("cnae") == 0).alias("per_code"),
        *count_by_status(),
        F.sum("idade_em_anos").alias("age_sum"),
        F.count("idade_em_anos").alias("ages"),
    )
    year, code, row_count, rank = (
        F.col(name) for name in ("year", "cnae", "establishments", "rank")
    )
    rank_window = Window.partitionBy(*by, "per_year", "per_code").orderBy(
        year.isNull() & code.isNull(), row_count.desc(), year, code
    )
    top_ranked = aggregated.withColumn("rank", F.row_number().over(rank_window)).filter(
        rank <= top_n
    )

    is_total = ~F.col("per_year") & ~F.col("per_code")
    is_peak = year.isNotNull() & (rank == 1)
    ranked_code = F.when(
        code.isNotNull(), F.struct(rank, code, row_count.alias("rows"))
    )
    total_columns = (*STATUS_COUNT_COLUMNS, "age_sum", "ages")
    return top_ranked.groupBy(*by).agg(
        *(total(F.when(is_total, F.col(name))).alias(name) for name in total_columns),
        F.max(F.when(is_peak, year)).alias("peak_year"),
        F.max(F.when(is_peak, row_count)).alias("peak_openings"),
        F.sort_array(F.collect_list(ranked_code)).alias("top_codes"),
    )
