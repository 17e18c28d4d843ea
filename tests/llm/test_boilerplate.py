"""Tests for per-host boilerplate line removal."""

from collections import Counter
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col

from plotseek.llm import jobs
from plotseek.llm.boilerplate import drop_boilerplate, host_of, visible_text
from plotseek.workspace import create_local_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_by_key,
    add_conflicting_columns,
    records,
)
from tests.support import LARGE_DATA_SETTINGS, configured, evaluate_column_function

SCHEMA = "page_id bigint, host string, text string"


def test_extracts_host_from_url(spark):
    urls = {
        "HTTPS://me:pw@WWW.Example.org.:8080/a@b?c": "www.example.org",
        " //example.org#top": "example.org",
        "http://[::1]:80/": "[::1]",
        "/only/a/path": None,
        "file:///x": None,
        None: None,
    }
    assert evaluate_column_function(spark, host_of, urls) == list(urls.values())


def test_extracts_visible_text_from_html(spark):
    pages = {
        '<title>t</title><script>a="</p>"</script><P>One <b>&amp;</b>  two': "One & two",
        "3 < 4<br>5": "3 < 4\n5",
        "<li>a<!-- <p> --></li><li>&lt;p&gt;</li><style>never closed": "a\n<p>",
        None: "",
    }
    assert evaluate_column_function(spark, visible_text, pages) == list(pages.values())


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_SETTINGS])
def test_drops_lines_by_page_frequency_per_host(spark, settings):
    long_text = "\n".join(f"line {i}" for i in range(50_000))
    pages = [
        (
            "a",
            "Menu\nhalf\nown\nown\nown\nown\n\n Menu\r",
            "half\nown\nown\nown\nown\n",
        ),
        ("a", "Menu\n\nhalf", "\nhalf"),
        ("a", f"half\n\n{long_text}\nMenu", f"half\n\n{long_text}"),
        ("a", "Menu", ""),
        ("a", None, None),
        ("a", "", ""),
        ("alone", "Menu\nhalf", "Menu\nhalf"),
        ("copies", "same", ""),
        ("copies", "same", ""),
        (None, "Menu", "Menu"),
        (None, "Menu", "Menu"),
    ]
    pages_df = create_local_dataframe(
        spark, pages, "host string, text string, expected string"
    )
    with configured(spark, settings):
        actual = records(
            drop_boilerplate(
                add_conflicting_columns(pages_df), max_ratio=0.5, min_pages=2
            )
        )
    assert len(actual) == len(pages) and all(
        row["text"] == row["expected"] for row in actual
    )
    assert sum(row["n_dropped"] for row in actual) == 7
    assert_conflicting_columns_preserved(actual[0])


def test_empty_input(spark):
    assert drop_boilerplate(create_local_dataframe(spark, [], SCHEMA)).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    pages_df = jobs.read_table(spark, sample_dir, "pages")
    rows = pages_df.select("page_id", "url", visible_text(col("html"))).collect()
    pages = [
        (page_id, urlsplit(url).hostname, text.split("\n"))
        for page_id, url, text in rows
    ]
    host_counts = Counter(host for _, host, _ in pages)
    line_counts = Counter(
        (host, line) for _, host, lines in pages for line in set(lines)
    )
    boilerplate = {
        key
        for key, count in line_counts.items()
        if count > 2 and count / host_counts[key[0]] > 0.1
    }
    expected = {}
    for page_id, host, lines in pages:
        content_lines = [line for line in lines if (host, line) not in boilerplate]
        expected[page_id] = (
            host,
            len(lines),
            len(lines) - len(content_lines),
            "\n".join(content_lines),
        )
    assert (
        boilerplate
        and collect_by_key(jobs.site_line_dedup(spark, sample_dir)) == expected
    )
