"""Index storage. Each dataset's vectors and IDF model are published together atomically."""

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from plotseek.errors import IncompatibleIndexError, NotBuiltError
from plotseek.files import Folder
from plotseek.operators.analysis import Analyzer
from plotseek.operators.indexing import (
    VECTOR_COLUMNS,
    DatasetSize,
    IdfModel,
    Index,
    book_count,
    document_frequencies,
    compute_dataset_sizes,
    with_idf,
)
from plotseek.sources.versions import Part, VersionedFolder

_EMPTY_SCHEMAS = {
    "model": "dataset string, feature int, doc_freq bigint, num_docs bigint, idf double",
    "vectors": (
        "doc_id bigint, dataset string, title string, author string, link string, book_id bigint, "
        "bookshelf string, features array<int>, counts array<int>, weights array<double>, "
        "norm double"
    ),
}


class IndexStore:
    """A directory that stores the current build of each dataset.

    Its manifest references each dataset's model and vectors and records the analyzer settings used.
    Readers resolve all three from a single manifest version, so they cannot mix builds.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = VersionedFolder(spark, path)
        self._saved_models: list[Part] = []

    def entries(self) -> dict[str, dict]:
        """Return the manifest entry for each stored dataset."""
        return self._folder.manifest().get("datasets", {})

    def unused_folders(self) -> list[str]:
        """List the directories that no current build references.

        They are safe to delete once no build is running and no reader is using an old version.
        """
        parts = (
            entry.get(table)
            for entry in self.entries().values()
            for table in _EMPTY_SCHEMAS
        )
        referenced = {part["folder"] for part in parts if part}
        names = Folder(self.spark, self.path).names()
        return [
            name
            for name in names
            if name not in referenced and not name.startswith("_")
        ]

    def build(
        self, books: DataFrame, analyzer: Analyzer, scope: Sequence[str] = ()
    ) -> list[str]:
        """Index and overwrite the datasets in ``books``, and return their names.

        Any other datasets in ``scope`` are dropped.
        """
        return IndexBuild(self, analyzer, analyzer.count_books(books)).finish(scope)

    def save(self, index: Index) -> None:
        """Write and publish a built index, overwriting its datasets."""
        tables = {"model": index.model.table, "vectors": index.vectors}
        self.publish(
            index.model,
            self._write(tables),
            imported=index.imported,
            signed=index.signed,
        )

    def save_model(self, model: IdfModel) -> None:
        """Overwrite the datasets in ``model`` with model-only entries.

        These support TF-IDF weighting but not search. Of the superseded models saved by this
        instance, only the latest is retained, for in-flight readers.
        """
        active_parts = [entry["model"] for entry in self.entries().values()]
        parts = self._write({"model": model.table})
        self.publish(model, parts)
        for part in [part for part in self._saved_models if part not in active_parts]:
            self._saved_models.remove(part)
            self._folder.discard(part)
        self._saved_models.append(parts["model"])

    def load(self, analyzer: Analyzer, datasets: Sequence[str] | None = None) -> Index:
        """Load the index for ``datasets``, defaulting to all datasets with vectors."""
        entries = self._usable("vectors", analyzer, datasets)
        vectors = self._read("vectors", entries)
        imported = any(entry["imported"] for entry in entries.values())
        signed = any(
            entry.get("signed", entry["imported"]) for entry in entries.values()
        )
        books = vectors.drop(*VECTOR_COLUMNS)
        return Index(
            self._model(analyzer, entries),
            books,
            vectors,
            imported,
            signed,
            written=True,
        )

    def refusals(self, analyzer: Analyzer) -> dict[str, str | None]:
        """Map each dataset with vectors to its ``analyzer`` mismatch, or None if compatible."""
        stored = {
            name: entry for name, entry in self.entries().items() if "vectors" in entry
        }
        return {
            name: _describe_analyzer_mismatch(entry["analyzer"], analyzer)
            for name, entry in stored.items()
        }

    def load_model(
        self, analyzer: Analyzer, datasets: Sequence[str] | None = None
    ) -> IdfModel:
        """Load the IDF model for ``datasets``, defaulting to all datasets."""
        return self._model(analyzer, self._usable("model", analyzer, datasets))

    def publish(
        self,
        model: IdfModel,
        parts: Mapping[str, Part],
        datasets_to_drop: Sequence[str] = (),
        build_id: str | None = None,
        imported: bool = False,
        signed: bool = False,
    ) -> None:
        """Commit ``parts`` to the manifest and record ``build_id``, if given, as published."""
        entry = {
            "build": build_id or uuid4().hex,
            "analyzer": model.analyzer.settings,
            "imported": imported,
            "signed": signed,
        }
        with self._folder.publishing() as manifest:
            if build_id:
                manifest.setdefault("builds", []).append(build_id)
            entries = manifest.setdefault("datasets", {})
            for dataset in datasets_to_drop:
                entries.pop(dataset, None)
            for dataset, size in model.extents.items():
                entries[dataset] = {**entry, **parts, "extent": size._asdict()}

    def is_published(self, build_id: str) -> bool:
        """Return whether this build has ever been published."""
        return build_id in self._folder.manifest().get("builds", [])

    def _write(self, tables: Mapping[str, DataFrame]) -> dict[str, Part]:
        return {
            name: self._folder.write_part(df, name, by_dataset=True)
            for name, df in tables.items()
        }

    def _usable(
        self, table: str, analyzer: Analyzer, datasets: Sequence[str] | None
    ) -> dict:
        stored = {
            name: entry for name, entry in self.entries().items() if table in entry
        }
        requested = sorted(stored if datasets is None else datasets)
        for dataset in requested:
            if dataset not in stored:
                raise NotBuiltError(
                    f"Dataset {dataset!r} is not built: no {table} in {self.path}."
                )
            _require_matching_analyzer(
                f"Dataset {dataset!r}", stored[dataset]["analyzer"], analyzer
            )
        return {dataset: stored[dataset] for dataset in requested}

    def _read(self, table: str, entries: Mapping[str, dict]) -> DataFrame:
        parts = {dataset: entry[table] for dataset, entry in entries.items()}
        return self._folder.read_datasets(parts, _EMPTY_SCHEMAS[table])

    def _model(self, analyzer: Analyzer, entries: Mapping[str, dict]) -> IdfModel:
        sizes = {
            dataset: DatasetSize(**entry["extent"])
            for dataset, entry in entries.items()
        }
        return IdfModel.of(self._read("model", entries), analyzer, sizes)


class IndexBuild:
    """A resumable build that writes counts, model and vectors, and publishes only when complete.

    Each completed step is checkpointed under ``build_id``. Rerunning with the same ID resumes from
    the last checkpoint, so texts are analyzed only once and the vectors always match the model. The
    vectors also contain the counts, so the intermediate counts table is deleted after publishing.
    """

    def __init__(
        self,
        store: IndexStore,
        analyzer: Analyzer,
        counts: DataFrame,
        build_id: str | None = None,
    ):
        self.build_id = build_id or uuid4().hex
        self._store = store
        self._analyzer = analyzer
        self._source = counts
        self._folder = VersionedFolder(
            store.spark, store.path, f"_builds/{self.build_id}"
        )
        self._progress = self._folder.manifest() or {"analyzer": analyzer.settings}
        _require_matching_analyzer(
            f"Build {self.build_id!r}", self._progress["analyzer"], analyzer
        )

    def write_model(self) -> IdfModel:
        """Run the build through the IDF model step and return the model."""
        sizes = compute_dataset_sizes(self._counted)
        table = self._step(
            "model",
            lambda: with_idf(document_frequencies(self._counted), book_count(sizes)),
        )
        return IdfModel.of(table, self._analyzer, sizes)

    def finish(self, scope: Sequence[str] = ()) -> list[str]:
        """Run the remaining steps, publish, and return the names of the built datasets.

        Any other datasets in ``scope`` are dropped.
        """
        if self._store.is_published(self.build_id):
            return list(
                compute_dataset_sizes(
                    self._folder.read_parts(self._progress["vectors"])
                )
            )
        model = self.write_model()
        self._step("vectors", lambda: model.vectorize(self._counted))
        parts = {name: self._progress[name] for name in ("model", "vectors")}
        self._store.publish(model, parts, scope, self.build_id)
        self._folder.discard(self._progress["counts"])
        return list(model.extents)

    @cached_property
    def _counted(self) -> DataFrame:
        return self._step("counts", lambda: self._source, by_dataset=False)

    def _step(
        self, name: str, compute: Callable[[], DataFrame], by_dataset: bool = True
    ) -> DataFrame:
        if name not in self._progress:
            self._progress[name] = self._folder.write_part(compute(), name, by_dataset)
            with self._folder.publishing() as manifest:
                manifest.update(self._progress)
        return self._folder.read_parts(self._progress[name])


def _describe_analyzer_mismatch(
    stored_settings: dict, analyzer: Analyzer
) -> str | None:
    differences = [
        f"{name} {stored_settings.get(name)} instead of {expected}"
        for name, expected in analyzer.settings.items()
        if stored_settings.get(name) != expected
    ]
    return " and ".join(differences) or None


def _require_matching_analyzer(
    label: str, stored_settings: dict, analyzer: Analyzer
) -> None:
    """Raise on mismatched analyzer settings, which would silently produce incorrect scores."""
    if differences := _describe_analyzer_mismatch(stored_settings, analyzer):
        raise IncompatibleIndexError(f"{label} has {differences}.")
