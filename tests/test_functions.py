"""Unit tests for column expressions. The corrupted values are synthetic test data."""

from dataclasses import replace
from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from shelfcover.functions import dates, numbers, stock, text
from shelfcover.policy import DEFAULT_POLICY, Policy, Thresholds
from shelfcover.sources.storage import create_literal_df

# Inputs: region, closing balance, average daily consumption (ADC).
# Expected: reported ADC, days of cover, suggested indent, stock health band.
METRIC_CASES = [
    ("Metro Region", 50, 10, 10, 5, 200, "Critical"),
    ("Metro Region", 150, 10, 10, 15, 100, "Normal"),
    ("Metro Region", 151, 10, 10, 15.1, 0, "Normal"),
    ("Central Warehouse", 250, 10, 10, 25, 0, "Excess"),
    ("Remote Region", 100, 10, 10, 10, 400, "Critical"),
    ("Remote Region", 450, 10, 10, 45, 50, "Normal"),
    ("Remote Region", 460, 10, 10, 46, 0, "Normal"),
    ("Remote Region", 500, 10, 10, 50, 0, "Excess"),
    ("Metro Region", 40, 0, 0, None, 40, None),
    ("Metro Region", -20, 10, 10, 2, 270, "Critical"),
    ("Metro Region", 300, -10, -10, 30, 550, "Critical"),
    ("Metro Region", 11, 1.1, 1.11, 9.91, 16.5, "Normal"),
    ("Metro Region", 1.005, 0, 0, None, 1.01, None),
    ("Metro Region", 40, None, None, None, None, None),
    ("Coastal Region", 50, 10, 10, 5, None, None),
    (None, 50, 10, 10, 5, None, None),
]


def compute_metrics(spark, cases, policy):
    input_df = create_literal_df(
        spark, cases, "region string, closing double, adc double"
    )
    region, closing, adc = map(col, input_df.columns)
    result_df = input_df.select(
        "*",
        numbers.ceil_cents(adc),
        stock.days_of_cover(closing, adc),
        stock.suggested_indent(closing, adc, region, policy),
        stock.stock_health(closing, adc, region, policy),
    )
    return [tuple(row) for row in result_df.collect()]


def test_metrics_at_every_threshold(spark):
    assert (
        compute_metrics(spark, [case[:3] for case in METRIC_CASES], DEFAULT_POLICY)
        == METRIC_CASES
    )


def test_clamped_indent_is_zero_without_consumption(spark):
    cases = [("Metro Region", 40, 0), ("Metro Region", 50, 10)]
    actual = compute_metrics(spark, cases, replace(DEFAULT_POLICY, clamp_indent=True))
    assert [row[5] for row in actual] == [0, 200]


def test_half_up_rounding_ignores_floating_point_error(spark):
    total = 0.7 + 0.1 + 0.005
    assert total < 0.805
    rounded = [numbers.round_total(lit(value)) for value in (total, -total)]
    assert tuple(spark.range(1).select(rounded).first()) == (0.81, -0.81)


def test_policy_from_dict():
    thresholds = {"critical": 1, "excess": 9, "target": 8, "skip": 4}
    policy = Policy.from_dict({"regions": {"Hill": thresholds}, "horizon_years": 1})
    assert policy.regions == {"Hill": Thresholds(1, 9, 8, 4)}
    assert policy.horizon_start(date(2024, 2, 29)) == date(2023, 2, 28)


def test_rejects_overlapping_bands():
    with pytest.raises(ValueError, match="above excess"):
        Thresholds(critical=9, excess=1, target=8, skip=4)
