"""Staging table of normalized books and their text, updated incrementally from edits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from plotseek.operators.scaling import list_datasets
from plotseek.operators.staging import (
    METADATA,
    find_changed_datasets,
    is_complete,
    get_latest_edits,
    normalize_records,
)
from plotseek.sources.versions import Part, VersionedFolder

BOOK_COLUMNS = ("doc_id", "dataset", *METADATA, "text")
BOOK_SCHEMA = (
    "doc_id bigint, dataset string, title string, author string, link string, book_id bigint, "
    "bookshelf string, text string"
)

_EMPTY_SCHEMA = f"{BOOK_SCHEMA}, edit_id bigint, edited_at timestamp, deleted boolean"


class StagedBooks:
    """A merge-on-read table of books: base data partitioned by dataset, plus pending changes.

    A merge writes only the edited records, so its cost does not depend on the stored text.
    Changes are compacted into the base data after ``max_changes`` merges. A deleted book is kept
    as a tombstone so that an older, late-arriving edit cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str, max_changes: int = 32):
        self._folder = VersionedFolder(spark, path)
        self._max_changes = max_changes

    def exists(self) -> bool:
        """Return whether books have ever been staged at this path."""
        return bool(self._folder.manifest())

    def read(self) -> DataFrame:
        """Return the current books, each with the ``edit_id`` that last changed it, if any."""
        return self._records().filter(~col("deleted")).drop("edited_at", "deleted")

    def replace(self, books: DataFrame, datasets: Sequence[str] = ()) -> None:
        """Overwrite the datasets in ``books`` and truncate any others listed in ``datasets``."""
        self.compact()
        edit_defaults = {
            "edit_id": lit(None).cast("bigint"),
            "edited_at": lit(None).cast("timestamp"),
            "deleted": lit(False),
        }
        self._publish_datasets(books.withColumns(edit_defaults), datasets)

    def merge(self, edits: DataFrame) -> None:
        """Upsert edits newer than the stored version. Idempotent and order-independent."""
        version = struct("edited_at", "edit_id")
        stored = self._records().filter(col("edit_id").isNotNull())
        newer_edits = (
            get_latest_edits(edits)
            .join(stored.select("doc_id", version.alias("stored")), "doc_id", "left")
            .filter(col("stored").isNull() | (version > col("stored")))
            .drop("stored")
        )
        changes = normalize_records(
            newer_edits.withColumn("deleted", col("deleted") | ~is_complete())
        )
        part = self._folder.write_part(changes, "changes")
        with self._folder.publishing() as manifest:
            manifest.setdefault("changes", []).append(part)
        if len(manifest["changes"]) >= self._max_changes:
            self.compact()

    def compact(self) -> None:
        """Compact pending changes by rewriting the affected datasets."""
        base, change_parts = self._snapshot()
        if change_parts:
            affected = find_changed_datasets(
                base, self._folder.read_parts(*change_parts)
            )
            self._publish_datasets(
                self._records().filter(col("dataset").isin(affected)), affected
            )

    def _snapshot(self) -> tuple[DataFrame, list[Part]]:
        manifest = self._folder.manifest()
        base = self._folder.read_datasets(manifest.get("datasets", {}), _EMPTY_SCHEMA)
        return base, manifest.get("changes", [])

    def _records(self) -> DataFrame:
        base, change_parts = self._snapshot()
        if not change_parts:
            return base
        changes = self._folder.read_parts(*change_parts)
        unchanged = base.join(changes.select("doc_id"), "doc_id", "left_anti")
        return unchanged.unionByName(
            get_latest_edits(changes), allowMissingColumns=True
        )

    def _publish_datasets(self, records: DataFrame, replaced: Sequence[str]) -> None:
        part = self._folder.write_part(records, "books", by_dataset=True)
        written = dict.fromkeys(list_datasets(self._folder.read_parts(part)), part)
        with self._folder.publishing() as manifest:
            existing = manifest.get("datasets", {})
            retained = {
                name: existing[name] for name in existing if name not in replaced
            }
            manifest.update(datasets=retained | written, changes=[])
