"""RFC 4180 parsing for entire CSV files stored in a string column.

Spark's ``from_csv`` parses one record in a fixed column order, so it cannot split a file or map
columns by header. All quantifiers are possessive to prevent backtracking, since a single field may
contain an entire book.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_substr,
    replace,
    substring,
    transform,
    when,
)

_QUOTED = r'"[^"]*+"'
_RECORD = rf'(?!\A\ufeff)(?:[^"\r\n]++|{_QUOTED}|\r(?!\n))++'
_FIELD = rf'((?:[^",]++|{_QUOTED})*+),'


def has_unclosed_quote(file_text: Column) -> Column:
    """Check whether the file ends inside a quoted field."""
    return regexp_count(file_text, lit('"')) % 2 == 1


def first_record(file_text: Column) -> Column:
    """Return the first record without its line ending, or null if the file has no records."""
    return regexp_substr(file_text, lit(_RECORD))


def records(file_text: Column) -> Column:
    """Return all records without line endings, skipping any byte-order mark and empty lines."""
    return regexp_extract_all(file_text, lit(_RECORD), 0)


def fields(record: Column) -> Column:
    """Split a record into unquoted field values. Empty values become null."""
    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(_FIELD)), _unquote
    )


def _unquote(field: Column) -> Column:
    unquoted = substring(field, 2, length(field) - 2)
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), replace(unquoted, lit('""'), lit('"')))
        .otherwise(field)
    )
