"""Raw payload audits: cast failures and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    substring,
    trim,
    when,
)

from shelfcover.functions.dates import parse_date
from shelfcover.functions.documents import filled_keys
from shelfcover.functions.numbers import parse_number, parse_sku
from shelfcover.schema import MEASURES, POSITION_COLUMNS

TYPED_COLUMNS = ("business_date", "sku", *MEASURES)


def count_cast_failures(raw_df: DataFrame) -> DataFrame:
    """Count null, blank and invalid values per file and typed column, with one invalid example."""
    col_index = col("place")
    raw_value = col("text")
    is_unparseable = (
        when(
            col_index == TYPED_COLUMNS.index("business_date"),
            parse_date(raw_value).isNull(),
        )
        .when(col_index == TYPED_COLUMNS.index("sku"), parse_sku(raw_value).isNull())
        .otherwise(parse_number(raw_value).isNull())
    )
    is_blank = trim(raw_value) == ""
    invalid_value = when(is_unparseable & ~is_blank, raw_value)
    return (
        raw_df.select(
            "source_file", posexplode(array(*TYPED_COLUMNS)).alias("place", "text")
        )
        # Invalid values are rare; grouping by them means the large aggregation holds only counters.
        .groupBy("source_file", "place", invalid_value.alias("bad_text"))
        .agg(
            count("*").alias("cells"),
            count_if(raw_value.isNull()).alias("nulls"),
            count_if(is_blank).alias("blanks"),
        )
        .groupBy(
            "source_file", get(lit(list(TYPED_COLUMNS)), col_index).alias("column_name")
        )
        .agg(
            F.sum("cells").alias("row_count"),
            F.sum("nulls").alias("null_count"),
            F.sum("blanks").alias("blank_count"),
            F.sum(when(isnull("bad_text"), 0).otherwise(col("cells"))).alias(
                "bad_count"
            ),
            F.min("bad_text").alias("bad_example"),
        )
    )


def profile_field_presence(raw_df: DataFrame) -> DataFrame:
    """Return the row count, file count and first and last ingestion times of each populated field.

    Fields other than the position columns come from the keys of the JSON object in `extra_fields`.
    """
    presence_mask = concat(
        *[when(isnull(name), "-").otherwise("x") for name in POSITION_COLUMNS]
    )
    # A file has few distinct field presence patterns, so explode per pattern instead of per row.
    patterns_df = raw_df.groupBy(
        "source_file",
        presence_mask.alias("filled"),
        filled_keys(col("extra_fields")).alias("extra"),
    ).agg(
        count("*").alias("rows"),
        F.min("ingested_at").alias("first"),
        F.max("ingested_at").alias("last"),
    )
    contract_fields = F.filter(
        lit(list(POSITION_COLUMNS)),
        lambda _, index: substring("filled", index + 1, 1) == "x",
    )
    fields_by_contract_flag = create_map(
        lit(True), contract_fields, lit(False), "extra"
    )
    return (
        patterns_df.select(
            "*", explode(fields_by_contract_flag).alias("in_contract", "fields")
        )
        .withColumn("field_name", explode("fields"))
        .groupBy("field_name", "in_contract")
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("source_file").alias("file_count"),
            F.min("first").alias("first_ingested_at"),
            F.max("last").alias("last_ingested_at"),
        )
    )
