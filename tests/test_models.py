"""Evaluate the models on held-out data and check for data leakage."""

from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from firmroll.models import division, forecast, inactivity, segments
from firmroll.models.holdout import is_held_out
from firmroll.operators import layers
from firmroll.plain_sql import with_shared_views
from firmroll.plans import predictions
from firmroll.plans.inputs import compute_gold_rows, read_valid_rows
from firmroll.schema import EXTRACT_DAY, STATUS
from tests.compare import (
    assert_same_rows,
    run_duckdb_query,
    collect_rows,
    collect_sorted_values,
)
from tests.tables import create_input_df, record


def test_inactivity_auc_and_calibration_on_held_out_rows(spark, large_tables):
    scored_df = predictions.inactivity_risk_model(spark, large_tables).where("held_out")
    scored_pdf = pd.DataFrame(collect_rows(scored_df))
    inactive_count = scored_pdf.inactive.sum()
    mean_rank = scored_pdf.probability.rank()[scored_pdf.inactive].mean()
    roc_auc = (mean_rank - (inactive_count + 1) / 2) / (
        len(scored_pdf) - inactive_count
    )
    assert roc_auc >= 0.78
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.inactive.mean(), abs=0.05
    )


def test_inactivity_model_ignores_held_out_labels_and_status_columns(spark, odd_tables):
    df = layers.enrich(read_valid_rows(spark, odd_tables), EXTRACT_DAY).dropna(
        subset=[STATUS]
    )
    status_cols = [name for name in df.columns if "situacao" in name]
    altered_df = df.withColumns(
        {
            **dict.fromkeys(status_cols, F.lit("20200101")),
            STATUS: F.when(is_held_out(), "08").otherwise(F.col(STATUS)),
        }
    )
    scored_rows = collect_rows(inactivity.score(df).drop("inactive"))
    assert len(scored_rows) == df.count()
    assert all(0 <= row["probability"] <= 1 for row in scored_rows)
    assert_same_rows(inactivity.score(altered_df).drop("inactive"), scored_rows)


@pytest.mark.parametrize("companies", [[], [10], [12], [10, 12, 13]])
def test_models_handle_empty_or_minimal_training_data(spark, companies):
    df = create_input_df(
        spark, "establishments", [record(company) for company in companies]
    )
    probabilities = collect_sorted_values(
        inactivity.score(layers.enrich(df, EXTRACT_DAY)), "probability"
    )
    expected_division = "56" if 12 in companies else None
    assert [0 <= probability <= 0.5 for probability in probabilities] == [True] * len(
        companies
    )
    assert collect_sorted_values(division.predict(df), "predicted_division") == [
        expected_division
    ] * len(companies)
    assert collect_sorted_values(segments.segment(df), "distance") == (
        [0.0] if companies else []
    )


def test_division_accuracy_on_held_out_rows(spark, large_tables):
    predictions_df = predictions.infer_activity_division(spark, large_tables).where(
        "held_out"
    )
    accuracy = predictions_df.selectExpr(
        "avg(int(actual_division = predicted_division))"
    ).first()[0]
    assert accuracy >= 0.55


def test_division_model_ignores_held_out_labels_and_name_case(spark, odd_tables):
    df = read_valid_rows(spark, odd_tables)
    masked_code = F.when(is_held_out(), "8888888").otherwise(
        F.col("cnae_fiscal_principal")
    )
    overrides = {
        "nome_fantasia": F.lower("nome_fantasia"),
        "cnae_fiscal_principal": masked_code,
    }
    predicted_rows = collect_rows(division.predict(df).drop("actual_division"))
    assert set(collect_sorted_values(predicted_rows, "predicted_division")) <= {
        "01",
        "47",
        "56",
        "99",
    }
    assert_same_rows(
        division.predict(df.withColumns(overrides)).drop("actual_division"),
        predicted_rows,
    )


def best_kmeans_cost(shares, weights):
    """Return the lowest weighted k-means cost across random restarts of Lloyd's algorithm."""
    rng, costs = np.random.default_rng(1), []
    for _ in range(30):
        centroids = shares[
            rng.choice(len(shares), 6, p=weights**0.7 / (weights**0.7).sum())
        ]
        for _ in range(20):
            sq_distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
            cluster_masks = [
                sq_distances.argmin(axis=1) == label
                for label in set(sq_distances.argmin(axis=1))
            ]
            centroids = np.array(
                [
                    np.average(shares[mask], axis=0, weights=weights[mask])
                    for mask in cluster_masks
                ]
            )
        costs.append(weights @ sq_distances.min(axis=1))
    return min(costs)


@pytest.mark.parametrize("data", ["large_tables", "small_tables", "odd_tables"])
def test_segmentation_converges_to_near_optimal_cost(spark, request, data):
    tables_dir = request.getfixturevalue(data)
    sql = """SELECT municipio, cnae_fiscal_principal[:2] AS division FROM usable
        WHERE cnae_fiscal_principal SIMILAR TO '[0-9]{7}'"""
    divisions_pdf = pd.DataFrame(run_duckdb_query(tables_dir, with_shared_views(sql)))
    counts = pd.crosstab(divisions_pdf.municipio, divisions_pdf.division)
    shares = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    segments_pdf = pd.DataFrame(
        collect_rows(predictions.municipality_segments(spark, tables_dir))
    )
    segments_pdf = segments_pdf.set_index("municipio").sort_index()

    centroids = (
        counts.groupby(segments_pdf.segment)
        .sum()
        .apply(lambda row: row / row.sum(), axis=1)
    )
    assigned_distances = np.linalg.norm(
        shares - centroids.loc[segments_pdf.segment].to_numpy(), axis=1
    )
    nearest_distances = np.linalg.norm(
        shares[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    weights = segments_pdf.establishments.to_numpy()
    assert segments_pdf.establishments.to_dict() == counts.sum(axis=1).to_dict()
    assert set(segments_pdf.segment) <= set(range(6))
    assert segments_pdf.distance.to_numpy() == pytest.approx(
        assigned_distances, abs=1e-6
    )
    assert (assigned_distances - nearest_distances).max() <= 0.02
    assert (
        weights @ assigned_distances**2
        <= 1.1 * best_kmeans_cost(shares, weights) + 1e-9
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_tables):
    sql = "SELECT uf, date_trunc('month', data_abertura)::DATE AS month FROM gold"
    opening_counts = Counter(
        collect_sorted_values(
            run_duckdb_query(large_tables, with_shared_views(sql)), "uf", "month"
        )
    )
    forecast_error = naive_error = 0
    for row in collect_rows(
        predictions.forecast_openings(spark, large_tables).dropna()
    ):
        month = row["month_start"]
        assert row["actual"] == opening_counts[row["uf"], month]
        forecast_error += abs(row["actual"] - row["forecast"])
        naive_error += abs(
            row["actual"]
            - opening_counts[row["uf"], month.replace(year=month.year - 1)]
        )
    assert 0 < forecast_error <= 0.9 * naive_error


@pytest.mark.parametrize("origin", [date(2024, 6, 1), date(2025, 6, 1)])
def test_forecast_uses_only_openings_before_origin(spark, odd_tables, origin):
    gold_df = compute_gold_rows(spark, odd_tables)
    opening_date = F.col("data_abertura")
    masked_df = gold_df.withColumn(
        "data_abertura", F.when(opening_date < origin, opening_date)
    )
    in_horizon = F.col("month_start").between(origin, date(origin.year + 1, 5, 1))
    full_forecast, masked_forecast = (
        collect_rows(
            forecast.openings(df, EXTRACT_DAY).where(in_horizon).drop("actual")
        )
        for df in (gold_df, masked_df)
    )
    assert set(Counter(collect_sorted_values(full_forecast, "uf")).values()) == {12}
    assert all(0 <= row["forecast"] < float("inf") for row in full_forecast)
    assert_same_rows(full_forecast, masked_forecast)


def test_forecast_is_zero_for_state_without_history(spark):
    rows = [
        record(data_inicio_atividade="20240110"),
        record(uf="RJ", data_inicio_atividade="0"),
    ]
    gold_df = layers.gold(create_input_df(spark, "establishments", rows), EXTRACT_DAY)
    forecast_df = forecast.openings(gold_df, EXTRACT_DAY).where("uf = 'RJ'")
    assert (
        collect_sorted_values(forecast_df, "actual", "forecast")
        == [(None, 0.0)] * 12 + [(0, 0.0)] * 12
    )


def test_small_municipalities_form_own_segments_among_many_larger_ones(spark):
    divisions = ["10"] * 256 + ["20", "30", "40", "50", "60"] * 200
    rows = [
        record(municipio=f"{municipality:04d}", cnae_fiscal_principal=f"{code}00000")
        for municipality, code in enumerate(divisions)
        for _ in range(3 if code == "10" else 2)
    ]
    segments_df = segments.segment(create_input_df(spark, "establishments", rows))
    assert Counter(
        collect_sorted_values(segments_df, "segment", "distance")
    ).keys() == {(n, 0) for n in range(6)}


def test_forecast_damps_growth_unless_supported_by_history(spark):
    def forecast_next_year(*yearly_counts):
        history = zip(range(2025 - len(yearly_counts), 2025), yearly_counts)
        rows = [
            record(data_inicio_atividade=f"{year}0710")
            for year, n in history
            for _ in range(n)
        ]
        gold_df = layers.gold(
            create_input_df(spark, "establishments", rows), EXTRACT_DAY
        )
        return sum(
            collect_sorted_values(
                forecast.openings(gold_df, EXTRACT_DAY).where("actual IS NULL"),
                "forecast",
            )
        )

    assert forecast_next_year(500) == pytest.approx(500)
    assert 3 < forecast_next_year(1, 3) < 3.1
    assert forecast_next_year(
        *(round(100 * 1.1**year) for year in range(20))
    ) == pytest.approx(673, rel=0.01)
