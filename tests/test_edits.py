"""Applying edits does not shuffle unedited books."""

from plotseek.operators.staging import replace_edited
from tests.support import configured, shuffle_meter


def test_unedited_books_are_not_shuffled_when_auto_broadcast_is_disabled(spark):
    books = spark.range(5000).selectExpr("id AS doc_id", "'old' AS text")
    edits = spark.range(20).selectExpr("id % 10 AS doc_id", "'new' AS text")
    updated_books = spark.range(5).selectExpr("id AS doc_id", "'new' AS text")
    no_auto_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with configured(spark, no_auto_broadcast), shuffle_meter(spark) as shuffle_metrics:
        merged = sorted(
            map(tuple, replace_edited(books, edits, updated_books).collect())
        )
    assert merged == [(i, "new") for i in range(5)] + [
        (i, "old") for i in range(10, 5000)
    ]
    assert shuffle_metrics["rows"] < 100
