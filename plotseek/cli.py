"""Build, search and maintain a stored index, or run any job, from the command line."""

import inspect
import json
import logging
import sys
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from plotseek import maintenance
from plotseek.errors import IncompatibleIndexError, NotBuiltError, UnknownDatasetError
from plotseek.operators.analysis import DEFAULT_NUM_FEATURES, Analyzer
from plotseek.operators.requests import DEFAULT_DATASET
from plotseek.operators.scaling import collect_small_table, union_all
from plotseek.operators.search import DEFAULT_TOP_N
from plotseek.plans.inputs import Inputs
from plotseek.plans.registry import get_all_jobs
from plotseek.service import SearchService
from plotseek.session import get_session
from plotseek.sources.corpus_csv import read_export
from plotseek.sources.dumps import Dump
from plotseek.sources.index_store import IndexStore
from plotseek.sources.reports import Output


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("plotseek").setLevel(logging.INFO)
    try:
        return options.command(get_session(options.local), options) or 0
    except (IncompatibleIndexError, NotBuiltError, UnknownDatasetError) as error:
        print(error, file=sys.stderr)
        return 2


def build(spark: SparkSession, options: Namespace) -> int:
    """Index datasets from the table raw_books. Exits with 1 if any had to be skipped."""
    inputs = Inputs(spark, options.tables)
    outcomes = maintenance.build_datasets(
        IndexStore(spark, options.index),
        inputs.texts("raw_books"),
        _analyzer(spark, options),
        inputs.known_datasets,
        options.datasets or None,
    )
    for outcome in outcomes:
        print(
            f"{outcome.dataset}: {outcome.status} ({outcome.source_rows} source rows)"
        )
    return int(any(outcome.status != "built" for outcome in outcomes))


def build_csv(spark: SparkSession, options: Namespace) -> int:
    """Index datasets from CSV files. Exits with 1 if any has no book."""
    exports = [export.split("=", 1) for export in options.exports]
    records = union_all(
        [read_export(spark, path, dataset) for dataset, path in exports]
    )
    store = IndexStore(spark, options.index)
    built = maintenance.index_records_without_ids(
        store, records, _analyzer(spark, options)
    )
    print("Built:", *built)
    return int(any(dataset not in built for dataset, _ in exports))


def update(spark: SparkSession, options: Namespace) -> None:
    """Apply the table book_edits to the index, analysing only the edited texts."""
    edits = Inputs(spark, options.tables).read("book_edits")
    store = IndexStore(spark, options.index)
    print("Updated:", *maintenance.apply_edits(store, edits, _analyzer(spark, options)))


def search(spark: SparkSession, options: Namespace) -> None:
    """Print a line of JSON for each query, or for each line of standard input."""
    with SearchService(
        IndexStore(spark, options.index), _analyzer(spark, options)
    ) as service:
        for q in options.queries or sys.stdin:
            start = time.perf_counter()
            found = service.search(q, options.dataset, options.top)
            hits = [hit.asDict() for hit in found.collect()]
            response = {
                "query": q.strip(),
                "dataset": options.dataset,
                "count": len(hits),
                "time_s": round(time.perf_counter() - start, 2),
                "results": hits,
            }
            print(json.dumps(response), flush=True)


def status(spark: SparkSession, options: Namespace) -> None:
    """List the stored datasets, and the folders that the current builds do not use."""
    store = IndexStore(spark, options.index)
    datasets = SearchService(store, _analyzer(spark, options)).status()
    datasets.drop("loaded").show(len(store.entries()))
    print("Not in use:", *store.unused_folders())


def export(spark: SparkSession, options: Namespace) -> None:
    """Write the index as a portable dump."""
    Dump.of(IndexStore(spark, options.index).load(_analyzer(spark, options))).write(
        options.dump
    )


def restore(spark: SparkSession, options: Namespace) -> None:
    """Replace datasets of the index by those of a dump."""
    dump = Dump.read(spark, options.dump)
    analyzer = _analyzer(spark, options)
    IndexStore(spark, options.index).save(dump.to_index(analyzer))
    for row in collect_small_table(dump.contents(analyzer.num_features)):
        print(f"{row.dataset}: {row.refusal or 'restored'}")


def run(spark: SparkSession, options: Namespace) -> None:
    """Run a job on a folder of tables, write its result and show the first rows."""
    job = get_all_jobs()[options.job]
    output = Output(spark, options.out)
    settings = options.settings
    if "out_dir" in inspect.signature(job).parameters:
        settings = {**settings, "out_dir": output.folder}
    output.table("result", job(spark, options.tables, **settings)).show(truncate=40)


def _analyzer(spark: SparkSession, options: Namespace) -> Analyzer:
    if options.stop_words is None:
        return Analyzer.english(options.features)
    words = collect_small_table(spark.read.parquet(options.stop_words).select("word"))
    return Analyzer(frozenset(row.word for row in words), num_features=options.features)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("plotseek", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        added = commands.add_parser(name, help=summary, description=summary)
        added.set_defaults(command=command)
        return added

    def add_for_index(command: Callable) -> ArgumentParser:
        added = add(command)
        added.add_argument("index", help="folder of the stored index")
        added.add_argument("--features", type=int, default=DEFAULT_NUM_FEATURES)
        added.add_argument(
            "--stop-words", help="Parquet table of words; by default English ones"
        )
        return added

    building = add_for_index(build)
    building.add_argument("tables", help="folder of the input tables")
    building.add_argument("datasets", nargs="*", help="by default all known datasets")
    add_for_index(build_csv).add_argument("exports", nargs="+", metavar="DATASET=PATH")
    add_for_index(update).add_argument("tables", help="folder of the input tables")
    searching = add_for_index(search)
    searching.add_argument("queries", nargs="*")
    searching.add_argument("--dataset", default=DEFAULT_DATASET)
    searching.add_argument("--top", type=int, default=DEFAULT_TOP_N)
    add_for_index(status)
    add_for_index(export).add_argument("dump", help="folder to write the dump to")
    add_for_index(restore).add_argument("dump", help="folder of the dump")
    running = add(run)
    running.add_argument(
        "job", choices=get_all_jobs(), metavar="JOB", help="one of %(choices)s"
    )
    running.add_argument("tables", help="folder of the input tables")
    running.add_argument("--out", help="folder for all output; by default a new one")
    running.add_argument(
        "--settings", type=json.loads, default={}, help="job arguments as JSON"
    )
    return parser
