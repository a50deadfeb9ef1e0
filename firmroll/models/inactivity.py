"""Logistic regression for the probability that an establishment is inactive.

All features have low cardinality, so training rows are pre-aggregated by feature combination.
Fitting on the weighted counts is equivalent, and scans the rows once instead of once per iteration.
"""

from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.functions.activities import division_code, primary_code
from firmroll.functions.evaluation import array_literal
from firmroll.functions.measures import count_rows, is_active, total
from firmroll.models.holdout import is_held_out
from firmroll.schema import HEAD_OFFICE, IDENTIFIER, STATES, STATUS
from firmroll.sources.parquet import write_layer
from firmroll.sources.storage import scratch_path

# L2 regularization strength, as the precision (1 / variance) of a zero-mean Gaussian prior.
_PRIOR_PRECISION = 4.0


@dataclass(frozen=True)
class InactivityModel:
    """Log-odds coefficients for inactivity: intercept, log-age slope and per-category weights."""

    intercept: float = 0.0
    age_slope: float = 0.0
    weights: dict[str, dict[int, float]] = field(default_factory=dict)

    def probability(self) -> Column:
        """Return an enriched row's inactivity probability. Unseen categories get zero weight."""
        log_odds = self.intercept + self.age_slope * _log_age()
        categoricals = _categorical_features()
        for name, weights in self.weights.items():
            weight_lookup = [
                weights.get(category) for category in range(max(weights) + 1)
            ]
            weight = F.get(
                array_literal(weight_lookup, "array<double>"), categoricals[name]
            )
            log_odds += F.coalesce(weight, F.lit(0.0))
        return 1 / (1 + F.exp(-log_odds))


def score(enriched_df: DataFrame) -> DataFrame:
    """Train on non-holdout rows and score every row that has a status.

    The input must be enriched but not null-filled, because missing contact details are features.
    """
    labelled_df = enriched_df.filter(F.col(STATUS).isNotNull())
    return labelled_df.select(
        *IDENTIFIER,
        is_held_out().alias("held_out"),
        (~is_active()).alias("inactive"),
        fit(labelled_df.filter(~is_held_out())).probability().alias("probability"),
    )


def fit(df: DataFrame) -> InactivityModel:
    """Fit the model on enriched rows that have a status."""
    categoricals = _categorical_features()
    counts = df.groupBy(
        _log_age().alias("log_age"),
        *(feature.alias(name) for name, feature in categoricals.items()),
    ).agg(
        count_rows().alias("weight"), F.avg((~is_active()).cast("int")).alias("label")
    )
    training_data = write_layer(
        counts,
        scratch_path(df.sparkSession, "cells"),
        taught=total("weight"),
        **{name: F.collect_set(name) for name in categoricals},
    )
    if not training_data.row_count:
        return InactivityModel()

    categories = {name: sorted(training_data.counts[name]) for name in categoricals}
    one_hot = ", ".join(
        f"double({name} = {value})"
        for name in categoricals
        for value in categories[name]
    )
    features = array_to_vector(F.expr(f"array(log_age, {one_hot})"))
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        regParam=_PRIOR_PRECISION / training_data.counts["taught"],
        tol=0.01,
    )
    model = regression.fit(training_data.rows.withColumn("features", features))
    coefficients = iter(model.coefficients.toArray().tolist())
    age_slope = next(coefficients)
    weights = {
        name: {value: next(coefficients) for value in categories[name]}
        for name in categoricals
    }
    return InactivityModel(model.intercept, age_slope, weights)


def _log_age() -> Column:
    return F.log1p(F.greatest("idade_em_anos", F.lit(0)))


def _categorical_features() -> dict[str, Column]:
    """Return categorical features, excluding fields recorded with the status to avoid leakage.

    Categories are indexed from 1, with 0 reserved for unknown values.
    """
    features = {
        "past_first_year": F.col("idade_em_anos") > 0,
        "division": division_code(primary_code()),
        "state": F.find_in_set("uf", F.lit(",".join(STATES))),
        "is_head_office": F.col("identificador_matriz_filial") == HEAD_OFFICE,
        "has_email": F.col("correio_eletronico").isNotNull(),
        "has_phone": F.col("telefone_1").isNotNull(),
    }
    return {
        name: F.coalesce(feature.cast("int") + 1, F.lit(0))
        for name, feature in features.items()
    }
