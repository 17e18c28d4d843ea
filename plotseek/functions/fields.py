"""Column expressions for parsing, normalizing and sorting source fields."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    date_from_unix_date,
    floor,
    from_json,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    unix_seconds,
    when,
)

# Strings treated as missing when they match the entire field; same as the pandas NA defaults.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def typed_literal(values: Sequence | dict, sql_type: str) -> Column:
    """Build an array or map literal, typed even when empty, passing all values in one JVM call."""
    return from_json(lit(json.dumps(values)), sql_type)


def is_present(field: Column) -> Column:
    """Check whether the field is neither null nor a missing-value marker. Never returns null."""
    return field.isNotNull() & ~array_contains(
        typed_literal(MISSING_MARKERS, "array<string>"), field
    )


def missing_as_null(field: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(is_present(field), field)


def empty_as_null(field: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(field, lit(""))


def book_number(source_id: Column) -> Column:
    """Parse the integer part of a plain decimal like " 12.75"; null if invalid or on overflow."""
    return regexp_extract(source_id, r"^ *([+-]?[0-9]+)(?:\.[0-9]+)? *\z", 1).try_cast(
        "bigint"
    )


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def dataset_sort_keys() -> list[Column]:
    """Return sort keys for ``dataset``: numeric names by value, then all others by code point."""
    name = col("dataset")
    digits = when(name.rlike(r"^[0-9]+\z"), regexp_replace(name, "^0+", ""))
    return [length(digits).asc_nulls_last(), digits, name]


def lookup_by_dataset(values_by_dataset: Mapping[str, int]) -> Column:
    """Look up the value for the row's ``dataset``, returning null if there is none."""
    return typed_literal(dict(values_by_dataset), "map<string,bigint>")[col("dataset")]


def matching_labels(**conditions: Column) -> Column:
    """Return an array with the name of each condition that is true."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )
