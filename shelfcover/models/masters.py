"""Lookups for the six manually maintained master sheets, which join by name and lack unique keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc_nulls_last,
    lit,
    struct,
    to_json,
    trim,
    upper,
    xxhash64,
)

from shelfcover.functions.text import match_name
from shelfcover.operators.merge import union_all
from shelfcover.operators.ranking import first_per_key, nulls_last
from shelfcover.operators.sizing import (
    LookupSize,
    fits_broadcast,
    measure_lookups,
    prepare_lookups,
)

# The value a spreadsheet writes to a cell when its formula fails.
_SHEET_ERROR_VALUE = "#ERROR!"


@dataclass(frozen=True)
class MatchRule:
    """The position column a sheet joins on, and whether the join ignores case."""

    column: str
    ignore_case: bool = False

    def key(self, column_name: str) -> Column:
        """Return the join key expression for a name column on either side of the join."""
        return upper(column_name) if self.ignore_case else col(column_name)


@dataclass(frozen=True)
class SheetSpec:
    """A master sheet's name column, match rule and attribute columns."""

    name_column: str
    match: MatchRule
    attributes: tuple[str, ...]


_BY_STORE = MatchRule("store_name")
_BY_ITEM = MatchRule("item_name")

SHEETS = {
    "outlet_category": SheetSpec("store_name", _BY_STORE, ("store_region",)),
    "item_category": SheetSpec(
        "item_name", _BY_ITEM, ("criticality", "frozen_ambient", "case_size")
    ),
    "item_freezer_volume": SheetSpec(
        "item_name", _BY_ITEM, ("frozen_capacity_in_ltr_for_one_unit",)
    ),
    "freezer_capacity": SheetSpec(
        "outlet_name", _BY_STORE, ("available_space_in_ltr",)
    ),
    "store_master": SheetSpec(
        "outlet_name",
        MatchRule("store_name", ignore_case=True),
        ("outlet_type", "field_coach", "area_coach", "city", "state_name"),
    ),
    "indent_cycles": SheetSpec(
        "store_name", _BY_STORE, ("last_indent_date", "indent_cycle")
    ),
}
MASTER_COLUMNS = tuple(
    column for sheet in SHEETS.values() for column in sheet.attributes
)


def deduplicate_store_master(store_master_df: DataFrame) -> DataFrame:
    """Keep one row per `match_name`, preferring a valid city, then null, then a formula error."""
    columns = ("outlet_name", *SHEETS["store_master"].attributes)
    is_error = trim("city").eqNullSafe(_SHEET_ERROR_VALUE)
    tiebreakers = [name for name in columns if name != "city"]
    keyed_df = store_master_df.select(
        match_name("outlet_name").alias("match_name"), *columns
    )
    return first_per_key(
        keyed_df, ["match_name"], [is_error, *nulls_last(["city", *tiebreakers])]
    )


@dataclass(frozen=True)
class Masters:
    """Some or all of the master sheets, keyed by sheet name, for joining to positions.

    The store master is always deduplicated to one row per store. Other sheets are deduplicated
    only when `unique` is set; otherwise duplicate join keys fan out the matching positions.
    """

    sheets: Mapping[str, DataFrame]
    unique: bool = False

    @property
    def columns(self) -> list[str]:
        """The attribute columns added by `attach`."""
        return [
            c for name in SHEETS if name in self.sheets for c in SHEETS[name].attributes
        ]

    @cached_property
    def lookups(self) -> dict[str, DataFrame]:
        """The lookup table for each sheet: a non-null `match_key` plus the sheet's attributes."""
        return {name: self._lookup(name) for name in self.sheets}

    @cached_property
    def fingerprint(self) -> str:
        """An order-independent checksum over all rows of all sheets, for change detection."""
        hashes_df = union_all(
            df.select(xxhash64(lit(name), to_json(struct("*"))).alias("hash"))
            for name, df in self.sheets.items()
        )
        checksum = hashes_df.agg(F.sum(col("hash").cast("decimal(28,0)"))).first()[0]
        return f"{checksum} {'unique' if self.unique else 'with repeats'}"

    def fan_out(self) -> int:
        """Return an upper bound on the number of rows `attach` produces per position."""
        return prod(size.most_matches for size in self._sizes.values())

    def are_broadcast(self) -> bool:
        """Return whether `attach` is guaranteed to broadcast all lookups and avoid a shuffle."""
        return self._is_measured and all(
            fits_broadcast(self._alike[rule][0], size)
            for rule, size in self._sizes.items()
        )

    def split_repeated(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows that may match exact duplicates in a sheet, and all other rows."""
        flagged_df, matches_duplicate = df, lit(False)
        for i, (rule, size) in enumerate(self._sizes.items()):
            if size.most_matches > 1:
                count_dfs = (
                    lookup_df.groupBy(lookup_df.columns).count()
                    for lookup_df in self._alike[rule]
                )
                keys_df = union_all(
                    count_df.filter("count > 1").select("match_key")
                    for count_df in count_dfs
                )
                key_col = f"_repeated_{i}"
                keys_df = keys_df.distinct().toDF(key_col)
                keys_df = (
                    broadcast(keys_df) if fits_broadcast(keys_df, size) else keys_df
                )
                flagged_df = flagged_df.join(
                    keys_df, rule.key(rule.column) == col(key_col), "left"
                )
                matches_duplicate |= col(key_col).isNotNull()
        matched_df = flagged_df.filter(matches_duplicate)
        unmatched_df = flagged_df.filter(~matches_duplicate)
        return matched_df.select(df.columns), unmatched_df.select(df.columns)

    def attach(self, positions_df: DataFrame) -> DataFrame:
        """Left-join every sheet to the positions.

        Each join uses its own key column. If it requires a shuffle, this lets Spark split a skewed
        store's partition and prevents downstream windows from inheriting a partitioning by store.
        """
        columns = [*positions_df.columns, *self.columns]
        for rule in self._alike:
            for lookup_df in self._prepared(rule):
                keyed_df = positions_df.withColumn("match_key", rule.key(rule.column))
                positions_df = keyed_df.join(lookup_df, "match_key", "left").drop(
                    "match_key"
                )
        return positions_df.select(columns)

    def _lookup(self, name: str) -> DataFrame:
        spec, df = SHEETS[name], self.sheets[name]
        if name == "store_master":
            df = deduplicate_store_master(df)
        elif self.unique:
            latest_first = (
                [desc_nulls_last("last_indent_date")] if name == "indent_cycles" else []
            )
            df = first_per_key(
                df, [spec.name_column], latest_first + nulls_last(spec.attributes)
            )
        join_key = spec.match.key(spec.name_column)
        return df.filter(join_key.isNotNull()).select(
            join_key.alias("match_key"), *spec.attributes
        )

    def _prepared(self, rule: MatchRule) -> list[DataFrame]:
        lookups = self._alike[rule]
        if not self._is_measured:
            # For a single sheet, Spark chooses the join strategy from its file sizes.
            return lookups
        return prepare_lookups(lookups, "match_key", self._sizes[rule])

    @property
    def _is_measured(self) -> bool:
        return any(len(lookups) > 1 for lookups in self._alike.values())

    @cached_property
    def _alike(self) -> dict[MatchRule, list[DataFrame]]:
        lookups_by_rule: dict[MatchRule, list[DataFrame]] = {}
        for name, lookup_df in self.lookups.items():
            lookups_by_rule.setdefault(SHEETS[name].match, []).append(lookup_df)
        return lookups_by_rule

    @cached_property
    def _sizes(self) -> dict[MatchRule, LookupSize]:
        sizes = measure_lookups(list(self._alike.values()), "match_key")
        return dict(zip(self._alike, sizes, strict=True))
