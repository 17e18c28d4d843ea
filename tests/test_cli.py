"""Tests for the CLI and job output files."""

import csv
import json

import pytest

from plotseek.cli import main
from plotseek.plans.latency import latency_report
from plotseek.plans.serving import search_responses


def read_csv_rows(directory):
    records = []
    for path in directory.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


@pytest.mark.usefixtures("spark")
def test_build_from_csv_and_search_end_to_end(tmp_path, capsys):
    csv_path = tmp_path / "books.csv"
    index_dir = str(tmp_path / "index")
    csv_path.write_text(
        'Title,Text\nWhales,"hunting\nwhales"\nMaps,buried treasure\nNA,whale\n'
    )
    assert main(["build-csv", index_dir, f"500={csv_path}"]) == 0
    assert main(["status", index_dir]) == 0
    capsys.readouterr()

    assert main(["search", index_dir, "a whale hunt", "--top", "1"]) == 0
    response = json.loads(capsys.readouterr().out)
    assert [(hit["title"], hit["similarity"]) for hit in response["results"]] == [
        ("Whales", 1.0)
    ]
    assert main(["search", index_dir, "whale", "--dataset", "2000"]) == 2
    assert main(["search", index_dir, "whale", "--features", "10"]) == 2


def test_exit_code_reports_skipped_and_unknown_datasets(awkward_dir, tmp_path):
    assert main(["build", str(tmp_path), awkward_dir, "500", "8000"]) == 1
    assert main(["build", str(tmp_path), awkward_dir, "trial"]) == 2


def test_latency_report_lists_skipped_datasets(spark, awkward_dir, tmp_path):
    report = latency_report(spark, awkward_dir, str(tmp_path)).collect()
    assert [(row.run_id, row.dataset) for row in report] == [
        (1, "500"),
        (1, "1000"),
        (4, "500"),
    ]
    skipped = {
        (row["run_id"], row["dataset"])
        for row in read_csv_rows(tmp_path / "skipped_datasets")
    }
    assert skipped == {("2", "500"), ("2", "1000"), ("3", "500")}
    assert len(read_csv_rows(tmp_path / "measurements")) == 8


def test_responses_are_written_as_json_lines(spark, awkward_dir, tmp_path):
    returned_rows = search_responses(spark, awkward_dir, str(tmp_path)).collect()
    jsonl = b"".join(
        path.read_bytes() for path in (tmp_path / "responses").glob("part-*")
    )
    responses = {
        record["request_id"]: record["response"]
        for record in map(json.loads, jsonl.splitlines())
    }
    assert responses == {
        row.request_id: json.loads(row.response) for row in returned_rows
    }
