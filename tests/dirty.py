"""Generate small source tables with a wide range and high rate of data quality issues.

All names, codes and corrupted values here are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path
from random import Random
from typing import Any

from shelfcover.schema import MEASURES, RECORD_FIELDS
from tests.support import march, noon, write_tables

STORES = ["North", "South", "East End", "Café West", "Big Warehouse", "Quay", "Hill"]
DIRTY_STORES = [
    None,
    "",
    "NORTH",
    "North ",
    "Nroth",
    "#REF!",
    "Retired Store\n",
    "retired store",
]
ITEMS = ["Oat Milk", "Rye Bread", "Crème", "चाय Tea", "Baker's Flour", "Peas"]
DIRTY_ITEMS = [
    None,
    "",
    "''",
    "OAT MILK",
    '"Oat  Milk "',
    "\tOat Milk",
    "Oat\xa0Milk",
    "Creme",
]
CODES = [f"S{number}" for number in range(12)]
DIRTY_CODES = [None, "", " s1", "S2\xa0", "\ts3\n", "X9"]
DIRTY_SKUS = [
    None,
    "",
    " ",
    "A1",
    "001",
    "2.0",
    "2.5",
    " 3 ",
    "-1",
    "1e0",
    "9" * 38,
    "9" * 39,
]
DIRTY_NUMBERS = [
    None,
    "",
    " ",
    "n/a",
    "NaN",
    "Infinity",
    "1e999",
    "1,204.5",
    "12.5d",
    "0x10",
    "\t1",
]
DIRTY_NUMBERS += [" 7.0 ", "1.2e1", "+3", ".5", "5.", "-4", "-0.0", "0", "400"]
DIRTY_DATES = [
    None,
    "",
    "2025-02-30",
    "2024",
    "31.01.2025",
    "2025-3-1",
    "2025-03-01 ",
    "2025-03-12",
]
DIRTY_DATES += ["2023-03-05", "2023-03-10", "2024-02-29", "2024-12-30"]
TYPES = [
    "Sales",
    "Sales",
    "Purchase",
    "Audit",
    "Shrinkage",
    "Transfer In",
    "Transfer Out",
]
DIRTY_TYPES = [
    None,
    "",
    "sales",
    "Sales ",
    "Returns",
    "Voided",
    "Adjustment",
    "a.b `c`",
]
REGIONS = [
    "Metro Region",
    "Metro Region",
    "Metro Region",
    "Remote Region",
    "Central Warehouse",
]
EXTRA_FIELDS = [
    '{"a.b": 1, "A.b": ""}',
    '{"x": 1, "x": null}',
    '{"y": null, "y": [1]}',
    "{}",
]
EXTRA_FIELDS += ['{"": "", "n": "null", "é": false}', "", ' {"sku": null} ']
EXTRA_FIELDS += [
    '{"sku": {"z": 1}}',
    '[{"w": 1}]',
    '{"cut": ',
    "null",
    '{"v": 1} tail',
    "{'q': 1}",
]
DIRTY_BODIES = [
    None,
    "",
    "null",
    "{}",
    "[]",
    '"text"',
    '{"data": [',
    "<html>",
    '{"data": {"a": 1}}',
]
DIRTY_BODIES += [
    '{"Data": [{}], "LastKey": "k1"}',
    '{"data": 5, "lastKey": "k1"}',
    "{} {}",
]
DIRTY_BODIES += [
    '{"data": {"lastKey": [1]}, "lastKey": "k1"}',
    '{"data": "", "lastKey": "k1"}',
]
DIRTY_FIELDS = [
    {"skuCode": 4, "closingBalance": 12.5},
    {"SKUCODE": "5", "openingCost": True},
]
DIRTY_FIELDS += [
    {"skuCode": 10**25, "Yield": 1.25e-7},
    {"Date": "x", "activity": '{"a": "\\"}'},
]
DIRTY_FIELDS += [
    {"activities": value}
    for value in ("none", "", 5, {"type": "Sales", "skuCode": [2]})
]
DIRTY_FIELDS += [
    {"activities": [{"quantity": {"cost": 9}, "type": "Sales", "cost": 2}]}
]


class _DirtyDataGenerator(Random):
    def mostly(
        self, clean_value: Any, dirty_values: list, dirty_rate: float = 0.15
    ) -> Any:
        return self.choice(dirty_values) if self.random() < dirty_rate else clean_value

    def number(self, name: str) -> str | None:
        is_common = name.startswith(("opening", "closing", "sales"))
        quarter_units = self.randrange(
            600 if "balance" in name and self.random() < 0.5 else 20
        )
        clean_value = quarter_units / 4 if is_common or self.random() < 0.2 else 0.0
        return self.mostly(str(clean_value), DIRTY_NUMBERS, 0.1 if is_common else 0.03)

    def position(self, day: int) -> dict:
        sku = self.randrange(len(ITEMS))
        restated_day = day - self.mostly(0, [1, 20])
        row = {
            "business_date": self.mostly(str(march(restated_day)), DIRTY_DATES, 0.05),
            "store_name": self.mostly(self.choice(STORES), DIRTY_STORES),
            "store_code": self.mostly(self.choice(CODES), DIRTY_CODES),
            "sku": self.mostly(str(sku), DIRTY_SKUS),
            "item_name": self.mostly(ITEMS[sku], DIRTY_ITEMS if sku < 3 else [None]),
            "category": self.mostly("Dairy", [None, "", "Bakery"]),
            "measuring_unit": self.mostly("Kg", [None, "Pcs"]),
            **{name: self.number(name) for name in MEASURES},
        }
        return self.mostly(row, [row | {"house_consumed_cost": None}])

    def raw_positions(self) -> list[dict]:
        rows = []
        for day in range(-45, 9):
            for delay in {1, self.choice([1, 2, 4, 12])}:
                load_metadata = {
                    "source_file": self.mostly(
                        f"business_date={march(day)}", ["hand made"], 0.05
                    ),
                    "load_dt": self.mostly(march(day), [None], 0.05),
                    "ingested_at": noon(min(day + delay, 9)),
                }
                rows += [
                    load_metadata | self.position(day)
                    for _ in range(self.choice([0, 3, 30, 40]))
                ]
        for row_id, row in enumerate(rows):
            row |= {"row_id": row_id, "extra_fields": self.mostly(None, EXTRA_FIELDS)}
        return rows + self.sample(rows, 50)

    def landing_rows(self) -> list[dict]:
        dirty_filenames = [
            "by hand (2)+%41",
            "business_date=2025-03-32/business_date=2025-03-01",
            "_x",
        ]
        days = [self.choice([-6, -5, -1, 0, 2, 5, 6, 8]) for _ in range(250)]
        return [
            self.position(day)
            | {
                "row_id": row_id,
                "source_file": self.mostly(
                    f"in/business_date={march(day)}.parquet", dirty_filenames
                ),
                "lot_code": self.mostly(None, ["", "L1"], 0.4),
            }
            for row_id, day in enumerate(days)
        ]

    def activities(self, dirty_elements: list) -> list | None:
        def make_activity() -> dict:
            activity_type = self.mostly(self.choice(TYPES), DIRTY_TYPES)
            return {
                "type": activity_type,
                "quantity": self.number("sales"),
                "cost": self.number("sales"),
            }

        elements = [
            self.mostly(make_activity(), dirty_elements)
            for _ in range(self.randrange(5))
        ]
        return self.mostly(elements, [None])

    def position_records(self) -> list[dict]:
        return [
            self.position(self.choice([-8, -6, -4, 0, 1]))
            | {"record_id": record_id, "activities": self.activities([None, {}])}
            for record_id in range(200)
        ]

    def json_record(self) -> Any:
        position = self.position(0)
        record = {
            field: position.get(column) for column, field in RECORD_FIELDS.items()
        }
        record["activities"] = self.activities(
            [None, 3, '{"type": "Sales", "quantity": 1}', []]
        )
        record |= self.mostly({}, DIRTY_FIELDS, 0.5)
        record = dict(self.sample(list(record.items()), len(record)))
        return self.mostly(record, [None, 7, "text", '{"skuCode": "1"}', [record], {}])

    def activity_pages(self) -> list[dict]:
        calls = []
        for run_id, code, day in product((1, 2, 3, 4), CODES, range(4, 11)):
            error_rate = 0.15 if run_id == 3 else 0.002
            cursors = [None, *["k1", 2, "k3"][: self.randrange(4)]]
            next_cursors = [*cursors[1:], self.choice([None, ""])]
            for cursor, next_cursor in zip(cursors, next_cursors, strict=True):
                page = {
                    "data": [
                        self.json_record()
                        for _ in range(self.randrange(3) * (day != 6))
                    ],
                    "lastKey": self.mostly(
                        next_cursor, ["k1", "nowhere", None], error_rate
                    ),
                }
                body = json.dumps(
                    page, indent=self.mostly(None, [1]), ensure_ascii=day > 6
                )
                call = {
                    "run_id": run_id,
                    "store_code": code,
                    "business_date": march(day),
                    "called_at": noon(10) + timedelta(seconds=self.randrange(300)),
                    "page_key": self.mostly(cursor and str(cursor), [""], error_rate),
                    "http_status": self.mostly(200, [None, 429, 500], error_rate),
                    "body": self.mostly(body, DIRTY_BODIES, error_rate * 2),
                }
                calls += self.mostly([call], [[call | {"http_status": 429}, call]])
        return [call | {"call_id": call_id} for call_id, call in enumerate(calls)]

    def sheet(
        self, names: list, dirty_names: list, *column_choices: list
    ) -> list[tuple]:
        sampled_names = self.sample(names, len(names) - 1) + self.sample(
            names + dirty_names, 4
        )
        rows = [
            (name, *[self.mostly(self.choice(c), [None]) for c in column_choices])
            for name in sampled_names
        ]
        return rows + self.sample(rows, 1)


def write_dirty_tables(folder: Path, seed: int) -> str:
    """Write all source tables with dirty data. The rows are deterministic for a given seed."""
    generator = _DirtyDataGenerator(seed)
    start = datetime(2025, 3, 10, 2)
    runs = [
        (1, start, None, None, None, None, None, None),
        (2, start, "", "", 2, False, "America/Denver", False),
        (3, start, "2025-03-04", "2025-03-10", -1, None, "Nowhere", False),
        (4, start, None, None, 0, False, "Asia/Kolkata", True),
        (5, start, None, "2025-03-01", None, None, None, False),
        (6, start, "2025-3-1", "2025-03-02", None, None, None, False),
        (7, start, "2025-03-02", "2025-03-01", None, None, None, False),
        (8, start, None, None, -1, None, "Nowhere", False),
        (9, start, None, None, 1, None, "+02:00", False),
        (10, start, None, None, 1, None, "", False),
    ]
    coaches, cities = ["Ada", "Bo"], ["York", "Bath", "#ERROR!", " #ERROR! "]
    store_column_choices = (["Kiosk", "Café"], coaches, coaches, cities, ["Upland", ""])
    order_dates = [march(3), march(10), march(12), date(2024, 11, 1)]
    return write_tables(
        folder,
        extract_runs=runs,
        store_list=[
            (list_pos, code, generator.mostly(generator.choice(STORES), DIRTY_STORES))
            for list_pos, code in enumerate(DIRTY_CODES[:-1] + CODES)
        ],
        activity_pages=generator.activity_pages(),
        position_records=generator.position_records(),
        landing_rows=generator.landing_rows(),
        raw_positions=generator.raw_positions(),
        outlet_category=generator.sheet(
            STORES, DIRTY_STORES, [*REGIONS, "Coastal Region"]
        ),
        item_category=generator.sheet(
            ITEMS, DIRTY_ITEMS, ["High", "Low"], ["Frozen"], [0, 6, 2.5, -1]
        ),
        item_freezer_volume=generator.sheet(ITEMS, DIRTY_ITEMS, [0.5, 2.0, 0.0]),
        freezer_capacity=generator.sheet(STORES, DIRTY_STORES, [0.0, 150.0, 400.0]),
        store_master=generator.sheet(STORES, DIRTY_STORES, *store_column_choices),
        indent_cycles=generator.sheet(
            STORES, DIRTY_STORES, order_dates, [7, 7, 14, 0, -3]
        ),
    )
