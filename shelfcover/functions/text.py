"""Cleaning, matching and hashing of manually entered names and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    lit,
    lower,
    md5,
    regexp_replace,
    trim,
    upper,
)

_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s+|(?<!\s)\s+\z"


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def coalesce_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def normalize_store_code(code: Column | str) -> Column:
    """Uppercase a store code and trim Unicode whitespace. Null becomes an empty string."""
    return upper(regexp_replace(coalesce_empty(code), _OUTER_WHITESPACE_PATTERN, ""))


def contains_ignore_case(text: Column | str, substring: str) -> Column:
    """Return whether `text` contains `substring`, ignoring case. Null text is treated as empty."""
    return lower(coalesce_empty(text)).contains(substring.lower())


def match_name(name: Column | str) -> Column:
    """Normalize a name for matching by trimming spaces and uppercasing it."""
    return upper(trim(name))


def clean_item_name(name: Column | str) -> Column:
    """Clean an item name for display: replace quotes with spaces, trim and collapse whitespace."""
    unquoted = regexp_replace(name, "[\"']+", " ")
    return regexp_replace(trim(unquoted), r"\s+", " ")


def product_name(name: Column | str) -> Column:
    """Return an item's canonical name, ignoring differences in quotes, spacing and case."""
    return match_name(clean_item_name(name))


def surrogate_key(name: Column | str) -> Column:
    """Hash a name to a non-negative key, ignoring case and surrounding spaces. Null stays null.

    The key is the first 60 bits of an MD5 digest, so other tools can reproduce it.
    """
    return conv(F.substring(md5(match_name(name)), 1, 15), 16, 10).cast("long")
