"""Tests for index persistence, rebuilds, resumable builds, serving and export/import."""

import shutil
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit, raise_error

from plotseek import maintenance
from plotseek.errors import (
    ConcurrentWriteError,
    IncompatibleIndexError,
    NotBuiltError,
    UnknownDatasetError,
)
from plotseek.service import SearchService
from plotseek.sources.dumps import Dump
from plotseek.sources.index_store import IndexBuild, IndexStore
from plotseek.sources.versions import VersionedFolder
from tests.awkward_tables import book, make_edit
from tests.support import make_books_df, rows, make_input_df
from tests.test_search import EXPECTED_HITS, TEXTS


@pytest.fixture(scope="module")
def built_folder(spark, analyzer, tmp_path_factory):
    index_dir = tmp_path_factory.mktemp("index")
    books = make_books_df(spark, TEXTS).union(
        make_books_df(spark, {10: "whale", 11: "map"}, "2000")
    )
    IndexStore(spark, str(index_dir)).build(books, analyzer)
    return index_dir


@pytest.fixture
def store(spark, built_folder, tmp_path):
    return IndexStore(spark, str(shutil.copytree(built_folder, tmp_path / "index")))


def hits(service, query, **options):
    return [
        (hit.doc_id, hit.similarity)
        for hit in service.search(query, **options).collect()
    ]


def test_single_query_results_match_batch_results(store, analyzer):
    with SearchService(store, analyzer) as service:
        assert {query: hits(service, query) for query in EXPECTED_HITS} == EXPECTED_HITS
        assert hits(service, "ship", top=0) == [(2, 1.0)]
        assert rows(service.status(["500", "2000", "8000"])) == [
            ("2000", 2, True, False),
            ("500", 4, True, True),
            ("8000", 0, False, False),
        ]


def test_warm_search_does_not_shuffle(store, analyzer):
    sc = store.spark.sparkContext
    with SearchService(store, analyzer) as service:
        service.search("whale")
        sc.setJobGroup("warm search", "A query on a loaded dataset")
        service.search("ship")
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("warm search"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert 0 < sum(stage.numCompletedTasks > 0 for stage in stages) <= 2


def test_unbuilt_dataset_raises_only_for_queries_with_terms(store, analyzer):
    with SearchService(store, analyzer) as service:
        assert hits(service, "the of", dataset="8000") == []
        with pytest.raises(NotBuiltError, match="8000"):
            service.search("whale", "8000")
    with pytest.raises(NotBuiltError, match="no model"):
        store.load_model(analyzer, ["8000"])


@pytest.mark.parametrize(
    "change", [{"num_features": 9}, {"stem": False}, {"stop_words": {"a"}}]
)
def test_load_rejects_incompatible_analyzer(store, analyzer, change):
    with pytest.raises(IncompatibleIndexError):
        store.load(replace(analyzer, **change))


def test_saving_model_invalidates_stale_vectors(store, analyzer):
    store.save_model(store.load_model(analyzer, ["2000"]))
    assert store.load(analyzer).datasets == ["500"]
    with pytest.raises(NotBuiltError, match="no vectors"):
        store.load(analyzer, ["2000"])


def test_rebuild_refreshes_service_and_preserves_other_datasets(spark, store, analyzer):
    entries_before = store.entries()
    with SearchService(store, analyzer) as service:
        assert hits(service, "whale", dataset="2000") == [(10, 1.0), (11, 0.0)]
        store.build(make_books_df(spark, {12: "ship", 13: "whale"}, "2000"), analyzer)
        assert hits(service, "whale", dataset="2000") == [(13, 1.0), (12, 0.0)]
    assert store.entries()["500"] == entries_before["500"]
    assert rows(store.load(analyzer).books, "doc_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (12,),
        (13,),
    ]
    assert store.unused_folders() == []


def test_interrupted_build_is_unpublished_and_resumes_without_rereading_texts(
    spark, store, analyzer
):
    entries_before = store.entries()
    term_counts = analyzer.count_books(make_books_df(spark, {7: "ship", 8: "map"}))
    IndexBuild(store, analyzer, term_counts, "nightly").write_model()
    assert store.entries() == entries_before

    unreadable_df = term_counts.withColumn(
        "features", raise_error(lit("The texts were read again."))
    )
    with pytest.raises(IncompatibleIndexError):
        IndexBuild(store, replace(analyzer, stem=False), unreadable_df, "nightly")
    IndexBuild(store, analyzer, unreadable_df, "nightly").finish(["500", "2000"])
    assert rows(store.load(analyzer).books, "dataset", "doc_id") == [
        ("500", 7),
        ("500", 8),
    ]

    store.build(make_books_df(spark, {9: "sea"}), analyzer)
    latest_entries = store.entries()
    IndexBuild(store, analyzer, unreadable_df, "nightly").finish(["500", "2000"])
    assert store.entries() == latest_entries


def test_datasets_without_books_are_skipped_and_keep_their_index(
    spark, store, analyzer
):
    entries_before = store.entries()
    records = make_input_df(
        spark, "raw_books", [book(1, "500", None, "x"), book(2, "100", "A", "map")]
    )
    outcomes = maintenance.build_datasets(
        store, records, analyzer, ["100", "500", "2000"]
    )
    assert outcomes == [
        ("100", "built", 1),
        ("500", "empty", 1),
        ("2000", "missing_input", 0),
    ]
    assert {name: store.entries()[name] for name in entries_before} == entries_before


def test_build_fails_fast_on_unknown_datasets(store, analyzer):
    with pytest.raises(UnknownDatasetError, match="trial"):
        maintenance.build_datasets(store, None, analyzer, ["500"], ["500", "trial"])


def test_apply_edits_is_idempotent(spark, store, analyzer):
    edits = [
        make_edit(1, 1, 0, "500", "a new island"),
        make_edit(2, 2, 0, "500", deleted=True),
    ]
    snapshots = []
    for _ in range(2):
        changed_datasets = maintenance.apply_edits(
            store, make_input_df(spark, "book_edits", edits), analyzer
        )
        assert changed_datasets == ["500"]
        snapshots.append(rows(store.load(analyzer).vectors))
    assert snapshots[0] == snapshots[1]
    assert [vector[0] for vector in snapshots[0]] == [1, 3, 4, 10, 11]


def test_csv_record_ids_are_deterministic_and_unique_across_datasets(
    spark, analyzer, tmp_path
):
    store, ids = IndexStore(spark, str(tmp_path)), []
    for dataset, num_partitions in [("500", 1), ("500", 3), ("2000", 1)]:
        records = [
            book(0, dataset, "Same", text) for text in ("whale", "whale", "ship")
        ]
        books_without_ids = (
            make_input_df(spark, "raw_books", records)
            .drop("doc_id")
            .repartition(num_partitions)
        )
        maintenance.index_records_without_ids(store, books_without_ids, analyzer)
        ids.append(
            [
                doc_id
                for (doc_id,) in rows(store.load(analyzer, [dataset]).books, "doc_id")
            ]
        )
    assert ids[0] == ids[1] and len({*ids[1], *ids[2]}) == 6

    deletion = make_input_df(
        spark, "book_edits", [make_edit(1, ids[0][0], 0, "500", deleted=True)]
    )
    assert maintenance.apply_edits(store, deletion, analyzer) == ["500"]
    assert rows(store.load(analyzer).books, "doc_id") == sorted(
        zip(ids[0][1:] + ids[2])
    )


def test_store_retains_only_its_last_two_saved_models(store, analyzer):
    for _ in range(5):
        store.save_model(store.load_model(analyzer, ["2000"]))
    assert len(store.unused_folders()) == 1
    assert store.load_model(analyzer).table.count() > 0


def test_restored_dump_returns_same_hits_as_source_index(
    spark, store, analyzer, tmp_path
):
    Dump.of(store.load(analyzer)).write(str(tmp_path / "dump"))
    target_store = IndexStore(spark, str(tmp_path / "other"))
    target_store.save(Dump.read(spark, str(tmp_path / "dump")).to_index(analyzer))
    restored = target_store.load(analyzer)
    doc_freq_columns = ["dataset", "feature", "doc_freq"]
    assert not restored.signed
    assert rows(restored.model.table.filter("doc_freq > 0"), *doc_freq_columns) == rows(
        store.load_model(analyzer).table, *doc_freq_columns
    )
    with SearchService(target_store, analyzer) as service:
        for query in ("whale captain", "whale ship map"):
            assert hits(service, query) == EXPECTED_HITS[query]
    with pytest.raises(IncompatibleIndexError, match="term counts"):
        edits = make_input_df(spark, "book_edits", [make_edit(1, 1, 0, "500")])
        maintenance.apply_edits(target_store, edits, analyzer)


def test_concurrent_publish_raises_for_slower_writer(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(ConcurrentWriteError), folder.publishing() as slower_manifest:
        slower_manifest["writer"] = "slower"
        with folder.publishing() as faster_manifest:
            faster_manifest["writer"] = "faster"
    assert folder.manifest() == {"writer": "faster"}
