"""Activity code analysis: rankings, primary and secondary counts, and co-occurrence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmroll.functions.activities import (
    CODE_LENGTH,
    all_codes,
    division_code,
    primary_code,
)
from firmroll.functions.measures import count_rows, is_active
from firmroll.sources.storage import materialize

# Code lists longer than the threshold are split into tiles of at most _TILE_SIZE codes per side.
_SHORT_LIST_THRESHOLD = 10
_TILE_SIZE = 128

# Sentinel code used to count rows in the same aggregation as the code pairs.
_ANY_CODE = -1


def top_activities(df: DataFrame, activities: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent primary codes with their description, active count and share."""
    counts = (
        df.filter(F.col("cnae_fiscal_principal").isNotNull())
        .groupBy(
            F.col("cnae_fiscal_principal").alias("cnae"), is_active().alias("is_active")
        )
        .count()
    )
    # Derive both the total and the ranking from these counts so they share one scan.
    total_count = counts.agg(F.sum("count")).scalar()
    code_counts = counts.groupBy("cnae").agg(
        F.sum("count").alias("establishments"),
        F.sum(F.when(F.col("is_active"), F.col("count")).otherwise(0)).alias("active"),
    )
    sort_order = [F.desc("establishments"), F.asc("cnae")]
    return (
        code_counts.orderBy(*sort_order)
        .limit(limit)
        .join(activities, "cnae", "left")
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("position"),
            "cnae",
            "descricao",
            "establishments",
            "active",
            (F.col("establishments") / total_count).alias("share"),
        )
    )


def leading_by_municipality(df: DataFrame, limit: int = 3) -> DataFrame:
    """Return each municipality's most frequent primary codes among active rows.

    ``location_quotient`` is the code's local share divided by its national share; values above 1
    indicate local concentration. Windows run over pre-aggregated counts, which bounds their size.
    """
    counts = (
        df.filter(is_active() & F.col("cnae_fiscal_principal").isNotNull())
        .groupBy("municipio", F.col("cnae_fiscal_principal").alias("cnae"))
        .agg(count_rows().alias("establishments"))
    )
    establishments = F.col("establishments")
    national_share = (
        F.sum(establishments).over(Window.partitionBy("cnae"))
        / counts.agg(F.sum(establishments)).scalar()
    )
    municipality_window = Window.partitionBy("municipio")
    shares = counts.withColumn("national_share", national_share).withColumns(
        {
            "position": F.row_number().over(
                municipality_window.orderBy(establishments.desc(), "cnae")
            ),
            "local_share": establishments
            / F.sum(establishments).over(municipality_window),
        }
    )
    return shares.filter(F.col("position") <= limit).select(
        "municipio",
        "position",
        "cnae",
        "establishments",
        "local_share",
        (F.col("local_share") / F.col("national_share")).alias("location_quotient"),
    )


def primary_and_secondary_counts(df: DataFrame, activities: DataFrame) -> DataFrame:
    """Count, per well-formed code, the rows that list it as primary and as secondary only."""
    is_primary = F.col("cnae").eqNullSafe(F.col("cnae_fiscal_principal"))
    counts = (
        df.withColumn("cnae", F.explode(all_codes()))
        .groupBy("cnae")
        .agg(
            F.count_if(is_primary).alias("as_primary"),
            F.count_if(~is_primary).alias("as_secondary"),
            F.count_if(is_active()).alias("active"),
        )
    )
    with_descriptions = counts.join(activities, "cnae", "left")
    return with_descriptions.select(
        "cnae", "descricao", "as_primary", "as_secondary", "active"
    )


def co_occurrence(df: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of codes that share a row.

    Pairs are generated within each row's code list, never across rows, and are aggregated
    map-side. The result size is bounded by the number of code pairs, not the number of rows.
    """
    pair_counts = (
        _generate_code_pairs(_build_code_tiles(df))
        .groupBy("a", "b")
        .agg(F.sum("count").alias("together"))
    )
    pair_counts = materialize(pair_counts, "tally")
    a = F.col("a")
    b = F.col("b")
    pair_count = F.col("together")
    code_counts = pair_counts.filter(a == b)
    coded_row_count = (
        code_counts.filter(a == _ANY_CODE).select(pair_count).scalar().cast("double")
    )
    marginal_product = F.col("rows_a").cast("double") * F.col("rows_b")
    return (
        pair_counts.filter(a < b)
        .join(code_counts.select("a", pair_count.alias("rows_a")), "a")
        .join(code_counts.select("b", pair_count.alias("rows_b")), "b")
        .select(
            F.lpad(a.cast("string"), CODE_LENGTH, "0").alias("cnae_a"),
            F.lpad(b.cast("string"), CODE_LENGTH, "0").alias("cnae_b"),
            "together",
            "rows_a",
            "rows_b",
            (pair_count * coded_row_count / marginal_product).alias("lift"),
        )
    )


def active_in_division(gold: DataFrame, division: str) -> DataFrame:
    """Return the name, address and email of active rows with any code in ``division``."""
    matches_primary = division_code(primary_code()) == division
    matches_any = F.exists(all_codes(), lambda code: division_code(code) == division)
    # A cheap prefilter avoids parsing the code list for most rows.
    prefilter = F.col("cnae_fiscal_principal").startswith(division)
    prefilter |= F.col("cnae_fiscal_secundaria").contains(division)
    return gold.filter(is_active() & prefilter & matches_any).select(
        "cnpj_completo",
        "nome_fantasia",
        "uf",
        "municipio",
        "logradouro",
        "numero",
        "complemento",
        "correio_eletronico",
        F.when(matches_primary, "primary").otherwise("secondary").alias("matched_by"),
    )


def _build_code_tiles(df: DataFrame) -> DataFrame:
    """Build tiles of sorted ``left`` and ``right`` codes to pair, with their row ``count``.

    A short list forms a single tile and is not shuffled. Pairing is quadratic in the list length,
    so tiles of longer lists are shuffled, which spreads a very long list across tasks and merges
    duplicate tiles. Exactly one tile per row is flagged as ``first``.
    """
    codes = F.sort_array(all_codes().cast("array<int>")).alias("codes")
    secondary_bytes = F.coalesce(F.octet_length("cnae_fiscal_secundaria"), F.lit(0))
    is_long = secondary_bytes > _SHORT_LIST_THRESHOLD * (CODE_LENGTH + 1)
    short_list_tiles = (
        df.filter(~is_long)
        .select(codes)
        .select("codes", "codes", F.lit(True), F.lit(1))
    )

    def slice_codes(index_col: str) -> Column:
        return F.slice("codes", F.col(index_col) * _TILE_SIZE + 1, _TILE_SIZE)

    last_tile = F.floor(F.greatest(F.size("codes") - 1, F.lit(0)) / _TILE_SIZE).cast(
        "int"
    )
    long_list_tiles = (
        df.filter(is_long)
        .select(codes)
        .withColumn("i", F.explode(F.sequence(F.lit(0), last_tile)))
        .withColumn("j", F.explode(F.sequence(F.col("i"), last_tile)))
        .select(
            slice_codes("i").alias("left"),
            slice_codes("j").alias("right"),
            (F.col("j") == 0).alias("first"),
        )
    )
    return (
        long_list_tiles.groupBy("left", "right", "first")
        .count()
        .union(short_list_tiles)
    )


def _generate_code_pairs(tiles: DataFrame) -> DataFrame:
    """Explode tiles into code pairs ``a <= b``, plus one ``_ANY_CODE`` self-pair per coded row."""
    needs_sentinel = F.col("first") & (F.size("left") > 0)
    left_codes = F.when(needs_sentinel, F.array_append("left", _ANY_CODE)).otherwise(
        F.col("left")
    )
    exploded = tiles.select(F.explode(left_codes).alias("a"), "right", "count")
    right_codes = F.when(F.col("a") == _ANY_CODE, F.array("a")).otherwise(
        F.col("right")
    )
    return exploded.select("a", F.explode(right_codes).alias("b"), "count").filter(
        "a <= b"
    )
