"""Tests for broadcast size limits, key skew handling and the core physical plans."""

import re
from posixpath import dirname
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from plotseek.files import Folder
from plotseek.operators import scaling
from plotseek.operators.scaling import BROADCAST_LIMIT_SETTING, Lookup, top_per_group
from plotseek.operators.search import search
from plotseek.operators.staging import to_books
from plotseek.plans.inputs import Inputs
from plotseek.sources.reports import Output
from plotseek.workspace import materialize, get_shared_folder, short_lived_tables
from tests.support import LARGE_DATA_SETTINGS, configured, rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    id_col = col("id")
    return spark.range(3000).withColumn(
        "key", when(id_col % 3 > 0, id_col).otherwise(0)
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, skewed, plan_of):
    lookup = Lookup.measured(
        spark.range(100).select(col("id").alias("key"), lit("x" * 1000))
    )
    assert lookup.size_bytes > 100_000
    assert "BroadcastHashJoin Inner" in plan_of(lookup.join_to(skewed, ["key"], "id"))
    with configured(spark, {**LARGE_DATA_SETTINGS, BROADCAST_LIMIT_SETTING: "100000"}):
        plan = plan_of(lookup.join_to(skewed, ["key"], "id"))
    assert "SortMergeJoin Inner" in plan
    broadcast_columns = re.findall(r"\) BroadcastExchange\nInput .*: (.*)", plan)
    assert {re.sub(r"#\w+", "", columns) for columns in broadcast_columns} == {
        "[key, salts]"
    }


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_preserves_rows_and_distributes_hot_key(
    spark, skewed, how, monkeypatch
):
    monkeypatch.setattr(scaling, "ROWS_PER_SALT", 10)
    lookup_df = spark.range(200).select(
        (col("id") % 100).alias("key"), col("id").alias("value")
    )
    with configured(
        spark,
        {**LARGE_DATA_SETTINGS, "spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        joined_df = Lookup.measured(lookup_df).join_to(skewed, ["key"], "id", how)
        assert rows(joined_df) == rows(skewed.join(lookup_df, "key", how))
        key_partitions = (
            joined_df.select("key", spark_partition_id()).distinct().collect()
        )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(row.key == 0 for row in key_partitions) > num_partitions // 2


def test_top_per_group_is_correct_above_window_group_limit_threshold(spark):
    df = spark.range(5000).withColumn("key", col("id") % 2)
    top_df = top_per_group(df, ["key"], ["id"], 1500)
    assert rows(top_df, "id", "rank") == [
        (row_id, row_id // 2 + 1) for row_id in range(3000)
    ]


def test_oversized_settings_table_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(scaling, "MAX_SETTINGS_ROWS", 5)
    with pytest.raises(ValueError, match="at most 5"):
        scaling.collect_small_table(spark.range(6))


def test_intermediate_tables_are_written_to_shared_folder(spark):
    shared_dir = get_shared_folder(spark).removeprefix("file:")
    assert {
        shared_dir in path for path in materialize(spark.range(3)).inputFiles()
    } == {True}


def test_short_lived_tables_deletes_only_tables_created_in_context(spark):
    with short_lived_tables():
        scoped_file = materialize(spark.range(3)).inputFiles()[0]
    unscoped_file = materialize(spark.range(3)).inputFiles()[0]
    assert not Folder(spark, dirname(scoped_file)).names()
    assert Folder(spark, dirname(unscoped_file)).names()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_analysis_uses_single_scan_and_stems_once(spark, awkward_dir, plan_of):
    inputs = Inputs(spark, awkward_dir)
    plan = plan_of(inputs.analyzer.count_books(to_books(inputs.read("raw_books"))))
    assert "Exchange" not in plan
    assert len(re.findall(r"\) \w*Python", plan)) == 1
    assert re.search(r"PushedFilters: .*IsNotNull\(text\)", plan)


def test_weighting_does_not_shuffle_books(spark, awkward_dir, plan_of):
    plan = plan_of(Inputs(spark, awkward_dir).index().vectors)
    assert not re.search(r"hashpartitioning\([^)]*doc_id", plan)


def test_search_prunes_partitions_and_applies_top_n_before_shuffle(
    spark, awkward_dir, plan_of
):
    inputs = Inputs(spark, awkward_dir)
    index = inputs.stored_index(Output(spark)).load(inputs.analyzer, ["500"])
    plan = plan_of(search(index, inputs.standing_queries(index.datasets)))
    assert re.search(r"PartitionFilters: .*dataset.* = 500", plan)
    assert re.search(r"row_number\(\), 10, Partial", plan)
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition|title", plan)
