"""Tests for generic operators against pure Python references, with skewed keys and nulls."""

from datetime import date
from itertools import pairwise, product
from random import Random
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from shelfcover.concurrency import run_concurrently
from shelfcover.models.silver import with_consumption
from shelfcover.operators import similarity, sizing
from shelfcover.operators.components import component_roots
from shelfcover.operators.merge import differing_rows, null_safe_join, union_all, upsert
from shelfcover.operators.ordered import with_preceding_aggregates
from shelfcover.operators.ranking import top_per_key
from shelfcover.operators.sizing import TASK_ROWS_SETTING, estimate_max_group_rows
from shelfcover.operators.trailing import SeriesSpec, with_trailing_means
from shelfcover.schema import typed_schema
from shelfcover.session import settings
from shelfcover.sources.storage import create_literal_df
from tests.compare import assert_same_rows
from tests.support import values


@pytest.fixture(scope="module")
def skewed():
    """Return (key, index, value) rows, most of which share one hot key."""
    rng = Random(0)
    keys = rng.choices(["hot", "a", "b", None], [12, 2, 1, 3], k=400)
    return [
        (key, index, rng.choice([None, 1.0, 2.5, -4.0]))
        for index, key in enumerate(keys)
    ]


def preceding_values(rows, key, index):
    return [
        value
        for row_key, row_index, value in rows
        if row_key == key and row_index < index
    ]


@pytest.mark.parametrize("group_bound", [None, 400])
def test_preceding_aggregates(spark, skewed, group_bound):
    df = create_literal_df(spark, skewed, "key string, place int, value double")
    aggregates = {"total": (F.sum, col("value")), "most": (F.max, col("value"))}
    actual = with_preceding_aggregates(
        df, ["key"], ["place"], aggregates, group_bound
    ).collect()
    assert len(actual) == len(skewed)
    for row in actual:
        non_null = [
            v for v in preceding_values(skewed, row.key, row.place) if v is not None
        ]
        assert (row.total, row.most) == (
            (sum(non_null), max(non_null)) if non_null else (None, None)
        )


@pytest.mark.parametrize("task_rows", [2, 60, 200, 1000])
def test_trailing_means_are_independent_of_slice_boundaries(spark, skewed, task_rows):
    df = create_literal_df(spark, skewed, "key string, place int, value double")
    series = SeriesSpec(["key"], ["place"])
    window_sizes = {"short": 3, "long": 20}
    with settings(spark, {TASK_ROWS_SETTING: task_rows}):
        actual = with_trailing_means(df, series, "value", window_sizes).collect()
    assert len(actual) == len(skewed)
    for row, (name, size) in product(actual, window_sizes.items()):
        non_null = [
            v
            for v in preceding_values(skewed, row.key, row.place + 1)[-size:]
            if v is not None
        ]
        assert row[name] == (pytest.approx(mean(non_null)) if non_null else None)


def test_series_with_many_skus_per_day_can_be_sliced(spark):
    skus = [None, 1 - 10**38, 10**38 - 1, 10**38 - 2, *range(-40, 40)]
    days = [None, date.min, date(2025, 3, 1), date.max]
    rows = [("North", None, *key, i) for i, key in enumerate(product(days, skus))]
    schema = typed_schema(
        "store_name", "item_name", "business_date", "sku", "sales_qty"
    )
    positions = create_literal_df(spark, rows, schema)
    unsliced_df = with_consumption(positions)
    with settings(spark, {TASK_ROWS_SETTING: 50}):
        assert_same_rows(with_consumption(positions), unsliced_df)


def test_top_rows_per_key(spark, skewed):
    df = create_literal_df(spark, skewed, "key string, place int, value double")
    top_df = top_per_key(df, ["key"], [desc("place")], 2, "rank").filter("key IS NULL")
    null_key_indices = [index for key, index, _ in skewed if key is None]
    assert values(top_df, "rank", "place") == [
        (1, null_key_indices[-1]),
        (2, null_key_indices[-2]),
    ]
    assert estimate_max_group_rows(df, ["key"]) == sum(
        key == "hot" for key, _, _ in skewed
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = Random(1)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *[(150, n) for n in range(100, 151)],
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    actual = component_roots(
        create_literal_df(spark, edges, "one int, other int")
    ).collect()
    assert sorted(actual) == sorted(
        (n, min(c)) for n, c in components.items() if n != min(c)
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("small_bucket", [0, 32])
def test_edit_distance_join_matches_brute_force(spark, monkeypatch, small_bucket):
    monkeypatch.setattr(similarity, "SMALL_BUCKET", small_bucket)
    rng = Random(2)

    def apply_random_edit(text):
        index = rng.randrange(len(text) + 1)
        return (
            text[:index]
            + rng.choice(["", "a", "é", "🙂"])
            + text[index + rng.randrange(2) :]
        )

    lengths = [0, 1, 2, 3, 5, 6, 7, 12, 25, 40] * 3
    targets = {"".join(rng.choices("abé", k=length)) for length in lengths}
    targets |= {apply_random_edit(text) for text in sorted(targets)}
    probes = {
        apply_random_edit(apply_random_edit(text)) for text in sorted(targets) * 5
    }
    matches_df = similarity.edit_distance_join(
        create_literal_df(spark, product([1], probes), "scope int, probe string"),
        create_literal_df(spark, product([1, 2], targets), "scope int, target string"),
        "scope",
    )
    pairs = [(1, *pair, edit_distance(*pair)) for pair in product(probes, targets)]
    assert sorted(matches_df.collect()) == sorted(
        pair for pair in pairs if pair[-1] <= 2
    )


def test_merge_operators_are_null_safe(spark):
    target_df = create_literal_df(
        spark, [(None, "old"), (1, "old"), (2, "old")], "key int, age string"
    )
    batch_df = create_literal_df(
        spark, [(None, "new"), (2, "old"), (3, "new")], "key int, age string"
    )
    merged_df = upsert(target_df, batch_df, ["key"])
    assert values(merged_df, "key", "age") == [
        (None, "new"),
        (1, "old"),
        (2, "old"),
        (3, "new"),
    ]
    assert values(null_safe_join(target_df, batch_df, ["key"], "left_semi"), "key") == [
        None,
        2,
    ]
    assert values(differing_rows(target_df, batch_df), "key") == [None, None, 1, 3]
    assert values(differing_rows(target_df, target_df.union(target_df)), "key") == [
        None,
        1,
        2,
    ]


def test_union_all_aligns_columns_by_name(spark):
    batches = [
        create_literal_df(spark, [(1, 2)], "a int, b int"),
        create_literal_df(spark, [(3,)], "b int"),
    ]
    assert values(union_all(batches), "a", "b") == [(None, 3), (1, 2)]


def test_lookup_sizes_are_measured_without_joining(spark):
    left_df = create_literal_df(
        spark, [("a",), ("a",), ("b",), ("b",), ("b",)], "key string"
    )
    right_df = create_literal_df(spark, [("a",), ("a",), ("c",)], "key string")
    combined, single, empty = sizing.measure_lookups(
        [[left_df, right_df], [left_df], [left_df.limit(0)]], "key"
    )
    assert (combined.most_matches, single.most_matches, empty) == (
        4,
        3,
        sizing.LookupSize(),
    )
    assert (
        combined.joined_bytes
        > combined.separate_bytes
        > single.separate_bytes
        == single.joined_bytes
    )


@pytest.mark.parametrize("repeats, joins", [(2, 1), (50, 2)])
def test_lookups_share_one_join_unless_fanout_is_high(spark, repeats, joins):
    lookups = [
        create_literal_df(spark, [("a", 1)] * repeats, f"key string, {c} int")
        for c in "xy"
    ]
    (size,) = sizing.measure_lookups([lookups], "key")
    assert len(sizing.prepare_lookups(lookups, "key", size)) == joins


def test_run_concurrently_raises_after_other_jobs_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
