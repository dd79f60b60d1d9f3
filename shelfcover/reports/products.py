"""Entity resolution for SKUs that refer to the same product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif

from shelfcover.functions.text import product_name
from shelfcover.operators.components import component_roots
from shelfcover.operators.merge import null_safe_join
from shelfcover.sources.storage import materialize


def build_identity_groups(bronze: DataFrame) -> DataFrame:
    """Group SKUs into connected components, linking those that have ever used the same name."""
    normalized_name = nullif(product_name("item_name"), lit("")).alias("name")
    raw_names = bronze.dropna(subset="sku").select("sku", "item_name").distinct()
    sku_names = materialize(raw_names.select("sku", normalized_name))

    # Linking each SKU to the minimum SKU for its name connects them all without pairwise edges.
    min_sku_by_name = (
        sku_names.dropna().groupBy("name").agg(F.min("sku").alias("owner"))
    )
    edges = null_safe_join(sku_names, min_sku_by_name, ["name"]).select("sku", "owner")
    roots = component_roots(edges).toDF("sku", "root")

    name_counts = min_sku_by_name.select(
        col("owner").alias("sku"), lit(1).alias("names")
    )
    skus = (
        sku_names.select("sku", lit(0).alias("names"))
        .unionByName(name_counts)
        .groupBy("sku")
        .agg(F.sum("names").alias("names"))
    )
    members = null_safe_join(skus, roots, ["sku"], "left").withColumn(
        "group_sku", coalesce("root", "sku")
    )
    groups = members.groupBy("group_sku").agg(
        count("*").alias("sku_count"), F.sum("names").alias("name_count")
    )
    return null_safe_join(members.select("sku", "group_sku"), groups, ["group_sku"])
