"""Tests for ML model quality on holdout weeks and for leakage of future data."""

from math import isfinite

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from shelfcover.definitions import definition
from shelfcover.learning import queries
from shelfcover.learning.demand import forecast_sales
from shelfcover.learning.risk import score_stockouts
from shelfcover.learning.segments import WEEKDAY_SHARE_COLUMNS, segment_profiles
from shelfcover.models.views import Views
from shelfcover.snapshot import FORECAST_START, RISK_START
from shelfcover.sources.storage import create_literal_df
from tests.compare import assert_same_rows, run_sql
from tests.support import make_bronze, march, raw_row, values


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def zero_future_measures(positions, is_future):
    measures = ("sales_qty", "closing_balance")
    return positions.withColumns(
        {c: when(is_future, 0.0).otherwise(col(c)) for c in measures}
    )


@pytest.mark.parametrize("folder", ["sample_dir", "dirty_dir"])
@pytest.mark.parametrize(
    "query, fixed_part, learnt",
    [
        (queries.demand_forecast, "forecast_frame", ["forecast_qty"]),
        (queries.stockout_risk, "stockout_outcomes", ["risk"]),
        (queries.store_segments, "weekly_profiles", ["segment", "distance"]),
    ],
)
def test_non_prediction_columns_match_reference_sql(
    spark, request, folder, query, fixed_part, learnt
):
    data_dir = request.getfixturevalue(folder)
    df = query(spark, data_dir)
    assert_same_rows(df.drop(*learnt), run_sql(definition(fixed_part), data_dir))
    assert all(
        isfinite(x) and x >= 0 for row in df.select(learnt).collect() for x in row
    )


def test_forecast_outperforms_mean_baseline(spark, large_dir):
    pdf = queries.demand_forecast(spark, large_dir).dropna().toPandas()
    assert len(pdf) >= 500
    mae = pdf[["forecast_qty", "baseline_qty"]].sub(pdf.actual_qty, axis=0).abs().mean()
    assert mae.forecast_qty <= 0.75 * mae.baseline_qty


def test_forecast_captures_weekly_seasonality(spark):
    weekday_sales = [2, 2, 2, 2, 4, 10, 0]
    rows = [
        raw_row(day, sales_qty=weekday_sales[march(day).weekday()])
        for day in range(-700, 3)
    ]
    forecast = (
        forecast_sales(make_bronze(spark, rows), march(3))
        .orderBy("business_date")
        .collect()
    )
    assert [row.forecast_qty for row in forecast] == pytest.approx(
        weekday_sales, abs=0.25
    )


def test_forecast_does_not_leak_future_data(spark, sample_dir):
    positions = Views(spark, sample_dir).positions
    zeroed_df = zero_future_measures(positions, col("business_date") >= FORECAST_START)
    assert_same_rows(
        *[forecast_sales(df, FORECAST_START) for df in (positions, zeroed_df)]
    )


def test_stockout_risk_has_high_auc_and_is_calibrated(spark, large_dir):
    pdf = queries.stockout_risk(spark, large_dir).toPandas()
    num_positives = pdf.ran_out.sum()
    num_negatives = (~pdf.ran_out).sum()
    assert min(num_positives, num_negatives) >= 100 and pdf.risk.between(0, 1).all()
    auc = (
        pdf.risk.rank()[pdf.ran_out].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert auc >= 0.88
    assert pdf.risk.mean() == pytest.approx(pdf.ran_out.mean(), abs=0.02)


def test_stockout_risk_does_not_leak_future_data(spark, sample_dir):
    positions = Views(spark, sample_dir).positions
    zeroed_df = zero_future_measures(positions, col("business_date") > RISK_START)
    scored = [
        score_stockouts(df, RISK_START, RISK_START) for df in (positions, zeroed_df)
    ]
    original_risks, zeroed_risks = (
        [row[-1] for row in values(df, "store_name", "sku", "risk")] for df in scored
    )
    assert original_risks and original_risks == pytest.approx(zeroed_risks)


@pytest.mark.parametrize("first_day, risk", [(-30, 0), (1, 0.5)])
def test_stockout_risk_handles_insufficient_training_data(spark, first_day, risk):
    positions = make_bronze(
        spark, [raw_row(day, closing_balance=5) for day in (first_day, 2)]
    )
    assert values(score_stockouts(positions, march(2), march(2)), "risk") == [risk]


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_segmentation_converges_to_compact_clusters(spark, request, folder):
    stores = queries.store_segments(spark, request.getfixturevalue(folder)).toPandas()
    profiles = stores[list(WEEKDAY_SHARE_COLUMNS)]
    centroids = stores.groupby("segment")[list(WEEKDAY_SHARE_COLUMNS)].mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(distances.argmin(axis=1)) == list(stores.segment)
    assert list(distances.min(axis=1)) == pytest.approx(list(stores.distance))
    assert (stores.distance**2).sum() <= 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_distinct_profiles_get_separate_segments_up_to_cluster_count(spark, kinds):
    monday_shares = [0.0] * 50 + [0.9, 1e-3, 1e-6][: kinds - 1]
    rows = [
        (str(i), share, 1 - share, *[0.0] * 5) for i, share in enumerate(monday_shares)
    ]
    schema = ", ".join(
        ["store_name string", *[f"{name} double" for name in WEEKDAY_SHARE_COLUMNS]]
    )
    segments = segment_profiles(create_literal_df(spark, rows, schema))
    assert set(values(segments, "segment")) == set(range(kinds))
