"""Infer which string columns are numeric and report what casting them would lose."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.functions.text import is_full_match

_NUMBER_PATTERN = r" *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)? *"
_LEADING_ZERO_PATTERN = r"\A *0[0-9]"


def infer_types(df: DataFrame) -> DataFrame:
    """Return one row per column with its inferred type and whether all its values are numeric.

    ``leading_zeros`` counts the values that would lose leading zeros in a numeric cast, which is
    why the data layers store every column as a string.
    """
    value = F.col("value")
    unpivoted = df.select(F.posexplode(F.array(*df.columns)).alias("position", "value"))
    unpivoted = unpivoted.withColumn(
        "number",
        F.when(is_full_match(value, _NUMBER_PATTERN), value.try_cast("double")),
    )
    is_number = F.col("number").isNotNull()
    column_stats = unpivoted.groupBy("position").agg(
        F.count(value).alias("non_null"),
        F.count("number").alias("numbers"),
        F.count(F.when(is_number, value.try_cast("bigint"))).alias("integers"),
        F.count_if(is_number & value.rlike(_LEADING_ZERO_PATTERN)).alias(
            "leading_zeros"
        ),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )
    positions = df.sparkSession.range(len(df.columns), numPartitions=1)
    positions = positions.select(F.col("id").cast("int").alias("position"))
    all_numeric = (F.col("non_null") > 0) & (F.col("numbers") == F.col("non_null"))
    all_integers = F.col("integers") == F.col("non_null")
    type_name = (
        F.when(all_numeric & all_integers, "bigint")
        .when(all_numeric, "double")
        .otherwise("string")
    )
    return positions.join(column_stats, "position", "left").select(
        "position",
        F.when(all_numeric, "number").otherwise("text").alias("kind"),
        F.coalesce("non_null", F.lit(0)).alias("non_null"),
        F.when(all_numeric, F.col("leading_zeros")).otherwise(0).alias("leading_zeros"),
        F.when(all_numeric, F.col("min_value")).alias("min_value"),
        F.when(all_numeric, F.col("max_value")).alias("max_value"),
        type_name.alias("type_name"),
    )


def apply_types(df: DataFrame, inferred_types: DataFrame) -> DataFrame:
    """Cast each column to the type that ``infer_types`` found for it."""
    type_by_position = dict(inferred_types.select("position", "type_name").collect())
    return df.select(
        [F.col(name).cast(type_by_position[i]) for i, name in enumerate(df.columns)]
    )
