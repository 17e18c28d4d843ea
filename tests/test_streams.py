"""Tests for streaming failures, restarts, duplicate rows and late-arriving data."""

import pytest
from pyspark.errors import StreamingQueryException

from plotseek.operators.indexing import Index
from plotseek.plans.streams import stream_corpus_files
from plotseek.streaming import inbox
from plotseek.streaming.inbox import read_inbox
from plotseek.streaming.monitoring import watch_latency
from plotseek.streaming.runner import StreamConfig
from plotseek.streaming.search import answer_requests
from plotseek.streaming.sinks import SinkTable
from tests.awkward_tables import at
from tests.support import make_books_df, rows, make_input_df


class CrashingSink(SinkTable):
    """Sink that fails after publishing a batch, before the stream commits it to the checkpoint."""

    def append(self, batch_df, batch_id):
        super().append(batch_df, batch_id)
        raise OSError("A failure made up for the test.")


def deliver_to_inbox(spark, base_dir, table_name, records):
    make_input_df(spark, table_name, records).write.parquet(
        str(base_dir / "inbox"), mode="append"
    )
    return read_inbox(spark, table_name, str(base_dir / "inbox"))


def test_requests_are_answered_exactly_once_after_crash_and_redelivery(
    spark, analyzer, tmp_path
):
    index = Index.build(
        make_books_df(spark, {1: "whale", 2: "ship"}), analyzer
    ).materialized()
    config = StreamConfig(str(tmp_path / "progress"))
    sink_path = str(tmp_path / "answers")
    first_request = (1, at(0), "ship", None, "1")
    second_request = (2, at(-9999), " ", None, None)

    stream = deliver_to_inbox(spark, tmp_path, "search_requests", [first_request])
    with pytest.raises(StreamingQueryException, match="made up"):
        crashing_sink = CrashingSink(spark, sink_path)
        answer_requests(
            stream, config, index, ["500"], crashing_sink
        ).awaitTermination()
    stream = deliver_to_inbox(
        spark, tmp_path, "search_requests", [first_request, second_request]
    )
    answer_requests(
        stream, config, index, ["500"], SinkTable(spark, sink_path)
    ).awaitTermination()

    responses = rows(
        SinkTable(spark, sink_path).read(), "request_id", "rank", "status", "doc_id"
    )
    assert responses == [(1, 1, "ok", 2), (2, 0, "empty_query", None)]


def test_event_arriving_a_year_late_updates_its_windows(spark, tmp_path):
    config = StreamConfig(str(tmp_path / "progress"))
    sink = SinkTable(spark, str(tmp_path / "windows"))
    old_event = (1, 1, at(0), "500", "a", 0, 1.0)
    recent_event = (2, 1, at(600_000), "2000", "a", 0, 1.0)
    for records in (
        [old_event, recent_event],
        [old_event, (3, 1, at(1), "500", "a", 1, 3.0)],
    ):
        stream = deliver_to_inbox(spark, tmp_path, "timing_log", records)
        watch_latency(stream, config, sink).awaitTermination()
    updated_df = sink.read().filter("dataset = '500'")
    assert rows(updated_df, "requests", "mean_s", "max_s") == [(2, 2.0, 3.0)] * 4
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_bytes_written_per_batch_do_not_grow_with_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(inbox, "BATCH_BYTES_PER_CORE", 1)
    timings = [(day, 1, at(1440 * day), "500", "a", 0, 1.0) for day in range(20)]
    inbox_dir = str(tmp_path / "inbox")
    make_input_df(spark, "timing_log", timings).write.option(
        "maxRecordsPerFile", 1
    ).parquet(inbox_dir)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    sink = SinkTable(session, str(tmp_path / "windows"))
    config = StreamConfig(str(tmp_path / "run"))
    watch_latency(
        read_inbox(session, "timing_log", inbox_dir), config, sink
    ).awaitTermination()

    def get_bytes_written(batch_id: int) -> int:
        patterns = f"windows/batch-{batch_id}-*/*", f"windows/*/{batch_id:010}.json"
        return sum(
            file.stat().st_size
            for pattern in patterns
            for file in tmp_path.glob(pattern)
        )

    assert 0 < get_bytes_written(19) <= 1.05 * get_bytes_written(1)
    assert sink.read().count() == 4 * 20


def test_backfill_is_idempotent(spark, awkward_dir, tmp_path):
    first_result, second_result = (
        rows(stream_corpus_files(spark, awkward_dir, str(tmp_path))) for _ in range(2)
    )
    assert first_result and first_result == second_result
    assert SinkTable(spark, str(tmp_path / "rejected_files")).read().count() == 6


def test_stream_with_trigger_interval_processes_new_rows_while_running(spark, tmp_path):
    config = StreamConfig(str(tmp_path / "progress"), interval="100 milliseconds")
    sink = SinkTable(spark, str(tmp_path / "windows"))
    stream = deliver_to_inbox(
        spark, tmp_path, "timing_log", [(1, 1, at(0), "500", "a", 0, 1.0)]
    )
    query = watch_latency(stream, config, sink)
    try:
        query.processAllAvailable()
        deliver_to_inbox(
            spark, tmp_path, "timing_log", [(2, 1, at(1), "500", "a", 1, None)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(sink.read(), "requests", "failed") == [(2, 1)] * 4
