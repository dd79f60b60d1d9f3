"""Tests that initial recommendations use nearby rows where possible and fall back to a search."""

from datetime import timedelta

import pytest

from shelfcover.models.masters import Masters
from shelfcover.operators.sizing import TASK_ROWS_SETTING
from shelfcover.reports.hindsight import compare_initial_and_latest_recommendations
from shelfcover.session import settings
from tests.support import (
    make_position_rows,
    march,
    noon,
    raw_row,
    track_shuffled_rows,
    table,
    values,
)


def compute_recommendations(spark, rows):
    masters = Masters(
        {"outlet_category": table(spark, "outlet_category", [])}, unique=True
    )
    return compare_initial_and_latest_recommendations(
        table(spark, "raw_positions", rows), masters
    )


def test_series_with_few_corrections_skip_fallback_search(spark):
    with track_shuffled_rows(spark) as shuffle_counts:
        assert (
            len(
                compute_recommendations(
                    spark, make_position_rows(closing_balance=8)
                ).collect()
            )
            == 4000
        )
    assert sum(count >= 4000 for count in shuffle_counts) <= 4


@pytest.mark.parametrize("task_rows", [100, 1000])
def test_initial_average_ignores_hundreds_of_later_corrections(spark, task_rows):
    rows = [raw_row(day, sales_qty=day, closing_balance=12) for day in (1, 2, 3)]
    correction_times = (noon(9) + timedelta(minutes=n) for n in range(200))
    rows += [
        raw_row(2, sales_qty=8, closing_balance=12, ingested_at=ts)
        for ts in correction_times
    ]
    with settings(spark, {TASK_ROWS_SETTING: task_rows}):
        actual = values(
            compute_recommendations(spark, rows),
            "business_date",
            "first_cover_days",
            "cover_days",
        )
    assert actual[-1] == (march(3), 6.0, 3.0)
