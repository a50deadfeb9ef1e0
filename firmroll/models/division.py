"""Predict an establishment's activity division from its trade name and secondary activities.

Naive Bayes trains in a single aggregation, and feature hashing keeps the model size fixed
regardless of the vocabulary size.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.functions.activities import division_code, primary_code, secondary_codes
from firmroll.functions.text import normalize_words
from firmroll.models.holdout import is_held_out
from firmroll.schema import IDENTIFIER

_NUM_FEATURES = 1 << 14
_SMOOTHING = 0.3


def predict(df: DataFrame) -> DataFrame:
    """Train on non-holdout rows with a well-formed code and predict the division of every row."""
    df = df.select(
        *IDENTIFIER,
        is_held_out().alias("held_out"),
        division_code(primary_code()).alias("actual_division"),
        _feature_tokens().alias("clues"),
    )
    df = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=_NUM_FEATURES
    ).transform(df)
    train_df = df.filter(~F.col("held_out") & F.col("actual_division").isNotNull())
    # Safe to collect: two-digit codes allow at most 100 divisions.
    divisions = sorted(
        row[0] for row in train_df.select("actual_division").distinct().collect()
    )
    predicted = F.lit(None).cast("string")
    if divisions:
        label = F.array_position(F.lit(divisions), F.col("actual_division")) - 1
        model = NaiveBayes(smoothing=_SMOOTHING).fit(
            train_df.withColumn("label", label)
        )
        df = model.transform(df)
        predicted = F.lit(divisions)[F.col("prediction").cast("int")]
    return df.select(
        *IDENTIFIER,
        "held_out",
        "actual_division",
        predicted.alias("predicted_division"),
    )


def _feature_tokens() -> Column:
    """Return the trade name's tokens plus each secondary code's division, prefixed with ``#``."""
    name_tokens = normalize_words(F.coalesce("nome_fantasia", F.lit("")))
    division_tokens = F.transform(
        secondary_codes(), lambda code: F.concat(F.lit("#"), division_code(code))
    )
    return F.concat(name_tokens, division_tokens)
