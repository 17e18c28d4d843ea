"""Pipeline that turns raw documents into a training-ready token archive.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Every
stage except the last preserves its input columns, regardless of their names, and returns an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from plotseek.llm import jobs
from plotseek.llm.chosen_path import drop_near_duplicates
from plotseek.llm.decontamination import mark_contamination
from plotseek.llm.line_quality import score_quality
from plotseek.workspace import materialize_result


def _pack_rows(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``required_cols`` plus a ``row`` struct that protects all columns from overwrites."""
    return docs.select(*required_cols, struct("*").alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier, including those with null or blank text."""
    scored = score_quality(
        _pack_rows(docs, "text"), jobs.fit_quality_model(spark, sf_dir)
    )
    return scored.filter(col("score") >= jobs.MIN_QUALITY).select("row.*")


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ID per group and rows with null IDs."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with at least 5% benchmark overlap. Rows with no words are kept."""
    flagged = mark_contamination(
        _pack_rows(docs, "text"), jobs.read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter(~col("contaminated")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target weight. Upsampled rows keep their ID."""
    return jobs.build_training_mix(_pack_rows(docs, "doc_id", "source", "text")).select(
        "row.*"
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Archive the tokens of every row, including duplicates, and return the entries read back."""
    return jobs.archive_tokens(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""

    def apply_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return jobs.read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        # A stage's input is deleted as soon as its output is written.
        return materialize_result(
            lambda: stage(spark, apply_stages(num_stages - 1), sf_dir)
        )

    return apply_stages(len(STAGES))
