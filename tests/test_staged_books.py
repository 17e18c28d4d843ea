"""Tests for staging table dataset replacement, merges and compaction."""

import pytest

from plotseek.sources.staged_books import StagedBooks
from tests.awkward_tables import make_edit
from tests.support import make_books_df, rows, make_input_df


def test_replace_preserves_other_datasets_and_their_edits(spark, tmp_path):
    staged_books = StagedBooks(spark, str(tmp_path))
    staged_books.replace(
        make_books_df(spark, {1: "old"}).union(
            make_books_df(spark, {2: "other"}, "0500")
        )
    )
    edits = [
        make_edit(1, 1, 0, "500", "edited"),
        make_edit(2, 2, 0, "0500", "other, edited"),
    ]
    staged_books.merge(make_input_df(spark, "book_edits", edits))
    staged_books.replace(make_books_df(spark, {3: "new"}))
    assert rows(staged_books.read(), "doc_id", "dataset", "text") == [
        (2, "0500", "other, edited"),
        (3, "500", "new"),
    ]


@pytest.mark.parametrize("max_changes", [1, 32], ids=["compacted", "pending"])
def test_late_edits_do_not_overwrite_newer_rows_or_undo_deletes(
    spark, tmp_path, max_changes
):
    staged_books = StagedBooks(spark, str(tmp_path), max_changes)
    staged_books.replace(make_books_df(spark, {1: "one", 2: "two", 3: "three"}))
    newer_edits = [
        make_edit(5, 1, 9, "2000", "moved"),
        make_edit(6, 2, 9, "500", deleted=True),
    ]
    older_edits = [
        make_edit(7, 1, 1, "500", "stale"),
        make_edit(8, 2, 1, "500", "revived"),
    ]
    for edits in (newer_edits, older_edits, newer_edits):
        staged_books.merge(make_input_df(spark, "book_edits", edits))
        assert rows(staged_books.read(), "doc_id", "dataset", "text", "edit_id") == [
            (1, "2000", "moved", 5),
            (3, "500", "three", None),
        ]
