"""Remove boilerplate lines that repeat across a website's pages, such as menus and footers."""

import html
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract,
    rtrim,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from plotseek.llm.frames import Columns, join_results, map_texts, unique_column_name
from plotseek.operators.scaling import (
    Lookup,
    broadcast_if_small,
    with_column_no_pushdown,
)
from plotseek.workspace import materialize

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
_NON_VISIBLE_HTML = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|title)\b.*?(?:</\1\s*>|\Z))",
    re.DOTALL | re.IGNORECASE,
)
# HTML elements that introduce a line break.
_LINE_BREAK = re.compile(
    r"</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form"
    r"|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^<>]*>",
    re.IGNORECASE,
)
_TAG = re.compile(r"<[/!?]?[A-Za-z][^<>]*>")


def host_of(url: Column) -> Column:
    """Extract a URL's lowercase host without userinfo, port or trailing dot; null if missing."""
    return nullif(rtrim(lower(regexp_extract(url, _HOST, 1)), lit(".")), lit(""))


def visible_text(markup: Column) -> Column:
    """Extract visible, non-blank lines from HTML and collapse whitespace. Null becomes empty."""
    return map_texts(_strip_markup, "text string", markup)["text"]


def _strip_markup(pages: list[bytes]) -> Columns:
    def extract_text(page: str) -> str:
        text = html.unescape(
            _TAG.sub("", _LINE_BREAK.sub("\n", _NON_VISIBLE_HTML.sub("", page)))
        )
        return "\n".join(
            " ".join(words) for words in map(str.split, text.split("\n")) if words
        )

    return {"text": [extract_text(page.decode(errors="replace")) for page in pages]}


def drop_boilerplate(
    pages: DataFrame, max_ratio: float = 0.1, min_pages: int = 3
) -> DataFrame:
    """Remove lines from ``pages`` (host, text) that appear on over ``max_ratio`` of a host's pages.

    A line must also appear on at least ``min_pages`` pages, so that small sites do not lose all
    their content. Lines are split on line feeds, trimmed and compared by 64-bit hash. Replaces
    ``text`` and adds ``n_lines`` (the original line count) and ``n_dropped``.

    Both page counts use partial aggregation before the shuffle, and the joins are broadcast or
    salted, so the input may be arbitrarily skewed by host.

    Every row counts as a page, including duplicates, and a line counts once per page. Lines exactly
    at the ratio, blank lines and all lines of pages with a null host are kept. Null and empty texts
    are unchanged and have no lines, but still count as pages. Long pages are not truncated. Empty
    input returns no rows.
    """
    page_col, lines_col, dropped_col = (
        unique_column_name(pages, name) for name in ("page", "lines", "dropped")
    )
    pages_with_id = materialize(
        pages.withColumn(page_col, monotonically_increasing_id())
    )
    pages_with_host = pages_with_id.filter(col("host").isNotNull())
    pages_with_host = pages_with_host.select(
        col(page_col).alias("page"), "host", "text"
    )
    line_hashes = materialize(_hash_lines(pages_with_host))

    line_counts = (
        line_hashes.dropDuplicates(["page", "host", "line"])
        .groupBy("host", "line")
        .agg(count("*").alias("line_pages"))
        .filter(col("line_pages") >= min_pages)
    )
    host_totals = Lookup.measured(
        pages_with_host.groupBy("host").agg(count("*").alias("host_pages"))
    )
    is_frequent = col("line_pages") / col("host_pages") > max_ratio
    boilerplate = (
        host_totals.join_to(line_counts, ["host"], "line")
        .filter(is_frequent)
        .select("host", "line")
    )
    dropped_positions = materialize(
        Lookup.measured(boilerplate)
        .join_to(line_hashes, ["host", "line"], "page")
        .groupBy("page")
        .agg(collect_list("place").alias(dropped_col))
    )

    split_lines = when(col("text") != "", split("text", "\n")).otherwise(array())
    annotated = join_results(
        pages_with_id, broadcast_if_small(dropped_positions), page=col(page_col)
    )
    annotated = with_column_no_pushdown(annotated, lines_col, split_lines)
    content_positions = array_except(sequence(lit(0), size(lines_col) - 1), dropped_col)
    cleaned_text = array_join(
        transform(content_positions, lambda i: col(lines_col)[i]), "\n"
    )
    output_columns = {
        "text": when(col(dropped_col).isNull(), col("text")).otherwise(cleaned_text),
        "n_lines": size(lines_col).cast("bigint"),
        "n_dropped": coalesce(array_size(dropped_col), lit(0)).cast("bigint"),
    }
    return annotated.withColumns(output_columns).drop(page_col, lines_col, dropped_col)


def _hash_lines(pages: DataFrame) -> DataFrame:
    lines = pages.select(
        "page", "host", posexplode(split("text", "\n")).alias("place", "line")
    )
    trimmed = btrim("line", lit(" \t\v\f\r"))
    return lines.filter(trimmed != "").withColumn("line", xxhash64(trimmed))
