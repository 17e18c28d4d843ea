"""Interactive single-query search against a stored index cached in memory."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from plotseek.errors import NotBuiltError
from plotseek.functions.fields import typed_literal, dataset_sort_keys
from plotseek.functions.stemming import stem
from plotseek.functions.text import split_ascii_whitespace
from plotseek.functions.vectors import round_similarity, to_float32
from plotseek.operators.analysis import Analyzer
from plotseek.operators.indexing import Index, explode_normalized_weights
from plotseek.operators.pairs import hit_sort_keys
from plotseek.operators.requests import DEFAULT_DATASET, MAX_TOP_N
from plotseek.operators.scaling import repartition_by
from plotseek.operators.search import DEFAULT_TOP_N
from plotseek.sources.index_store import IndexStore
from plotseek.workspace import create_local_dataframe

logger = logging.getLogger(__name__)

_METADATA = ("title", "author", "link")
HIT_SCHEMA = "rank int, doc_id bigint, title string, author string, link string, similarity double"
_STATUS_SCHEMA = "dataset string, documents bigint, idf_model boolean, loaded boolean"


@dataclass(frozen=True)
class _LoadedDataset:
    """A dataset build cached on the executors and recomputed from storage on executor loss.

    Postings and books are co-partitioned, so a search needs no shuffle. Postings are sorted by
    feature, so a short query scans only the cached batches that contain its features. Features are
    cast to strings because Spark inlines numeric literals in generated code, which would force a
    recompile for every query.
    """

    build_id: str
    num_docs: int
    idf: DataFrame
    postings: DataFrame
    books: DataFrame

    @classmethod
    def of(cls, index: Index, build_id: str) -> "_LoadedDataset":
        (dataset_size,) = index.model.extents.values()
        string_cast = {"feature": col("feature").cast("string")}
        postings = explode_normalized_weights(
            repartition_by(index.vectors, "doc_id"), "doc_id"
        ).drop("dataset")
        missing_cols = dict.fromkeys(
            {*_METADATA} - {*index.books.columns}, lit(None).cast("string")
        )
        books = index.books.withColumns(missing_cols).select("doc_id", *_METADATA)
        return cls(
            build_id,
            dataset_size.rows,
            index.model.table.select("feature", "idf")
            .withColumns(string_cast)
            .persist(),
            postings.withColumns(string_cast).sortWithinPartitions("feature").persist(),
            repartition_by(books, "doc_id").persist(),
        )

    def release(self) -> None:
        for df in (self.idf, self.postings, self.books):
            df.unpersist()

    def top_books(self, counts: dict[int, int], top: int) -> DataFrame:
        """Return the ``top`` books by cosine similarity, given a query's feature counts."""
        in_query = col("feature").isin([str(feature) for feature in counts])
        idf = {int(row.feature): row.idf for row in self.idf.filter(in_query).collect()}
        unseen_idf = math.log(self.num_docs + 1)
        weights = {
            feature: tf * idf.get(feature, unseen_idf) for feature, tf in counts.items()
        }
        norm = math.hypot(*weights.values()) or 1.0
        unit_vector = {feature: weight / norm for feature, weight in weights.items()}
        query_weight = typed_literal(unit_vector, "map<string,double>")[col("feature")]
        scores = (
            self.postings.filter(in_query)
            .groupBy("doc_id")
            .agg(to_float32(F.sum(col("weight") * query_weight)).alias("score"))
        )
        return (
            self.books.join(scores.hint("shuffle_hash"), "doc_id", "left")
            .fillna({"score": 0.0})
            .orderBy(hit_sort_keys())
            .limit(top)
            .select("doc_id", *_METADATA, round_similarity(col("score")))
        )


class SearchService:
    """Serves single queries. Datasets are loaded lazily and reloaded after a rebuild."""

    def __init__(self, store: IndexStore, analyzer: Analyzer):
        self._store = store
        self._analyzer = analyzer
        self._query_tokens = analyzer.query_tokens(col("q"))
        self._loaded: dict[str, _LoadedDataset] = {}

    def __enter__(self) -> "SearchService":
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()

    def search(
        self, q: str, dataset: str = DEFAULT_DATASET, top: int = DEFAULT_TOP_N
    ) -> DataFrame:
        """Return the ``top`` most similar books, clamping ``top`` between 1 and ``MAX_TOP_N``.

        A query with no terms returns no hits. Otherwise, raise ``NotBuiltError`` if the dataset is
        not built, or ``IncompatibleIndexError`` if it was built with different analyzer settings.
        """
        hits = []
        if counts := self._count_features(q):
            hits = (
                self._load(dataset)
                .top_books(counts, max(1, min(top, MAX_TOP_N)))
                .collect()
            )
        ranked = [(rank, *hit) for rank, hit in enumerate(hits, 1)]
        return create_local_dataframe(self._store.spark, ranked, HIT_SCHEMA)

    def preload(self, datasets: Sequence[str]) -> None:
        """Warm the cache, skipping datasets that are not built."""
        for dataset in datasets:
            try:
                self._load(dataset).postings.count()
            except NotBuiltError as error:
                logger.warning("Not preloaded: %s", error)

    def refresh(self) -> dict[str, dict]:
        """Evict stale builds from the cache and return the store's manifest entries."""
        entries = self._store.entries()
        for dataset, loaded in list(self._loaded.items()):
            if entries.get(dataset, {}).get("build") != loaded.build_id:
                self._loaded.pop(dataset).release()
        return entries

    def status(self, datasets: Sequence[str] | None = None) -> DataFrame:
        """Return each dataset's vector count, whether it has a model and whether it is loaded."""
        entries = self.refresh()
        rows = []
        for dataset in entries if datasets is None else datasets:
            entry = entries.get(dataset, {})
            num_docs = entry["extent"]["rows"] if "vectors" in entry else 0
            rows.append((dataset, num_docs, "model" in entry, dataset in self._loaded))
        return create_local_dataframe(self._store.spark, rows, _STATUS_SCHEMA).orderBy(
            dataset_sort_keys()
        )

    def close(self) -> None:
        """Unpersist all cached datasets."""
        while self._loaded:
            self._loaded.popitem()[1].release()

    def _count_features(self, q: str) -> dict[int, int]:
        """Return the query's feature counts.

        Spark evaluates expressions on a literal row during planning, so this triggers no job.
        """
        query_df = self._store.spark.sql("VALUES (0)").select(lit(q).alias("q"))
        (tokens,) = query_df.select(self._query_tokens).first()
        terms = " ".join(map(stem, tokens) if self._analyzer.stem else tokens)
        row = self._analyzer.count_features(
            query_df, split_ascii_whitespace(lit(terms))
        ).first()
        return dict(zip(row.features, row.counts))

    def _load(self, dataset: str) -> _LoadedDataset:
        entries = self.refresh()
        if dataset not in self._loaded:
            index = self._store.load(self._analyzer, [dataset])
            self._loaded[dataset] = _LoadedDataset.of(
                index, entries.get(dataset, {}).get("build")
            )
        return self._loaded[dataset]
