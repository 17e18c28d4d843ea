"""Dataset statistics derived from book metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    sort_array,
    when,
)

from plotseek.functions.fields import typed_literal
from plotseek.functions.text import digest, strip
from plotseek.operators.scaling import list_datasets
from plotseek.workspace import materialize


def find_duplicate_titles(books: DataFrame) -> DataFrame:
    """Find titles shared by multiple books within a dataset. Texts are compared by digest."""
    normalized = books.withColumns(
        {"title": strip(col("title")), "text": digest(col("text"))}
    )
    title_stats = normalized.groupBy("dataset", "title").agg(
        count("*").alias("books"),
        count_distinct("text").alias("texts"),
        count_distinct("author").alias("authors"),
        F.min("doc_id").alias("first_doc_id"),
    )
    return title_stats.filter(col("books") > 1)


def count_shared_works(books: DataFrame) -> DataFrame:
    """Count the book ids shared by each pair of datasets.

    Works are aggregated by the set of datasets that contain them, which avoids a self-join.
    """
    membership_counts = materialize(
        books.filter(col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(sort_array(collect_set("dataset")).alias("holders"))
        .groupBy("holders")
        .count()
    ).withColumn("dataset", explode("holders"))
    datasets = list_datasets(membership_counts)
    is_shared = array_contains("holders", col("other_dataset"))
    return (
        membership_counts.withColumn(
            "other_dataset", explode(typed_literal(datasets, "array<string>"))
        )
        .filter(col("dataset") != col("other_dataset"))
        .groupBy("dataset", "other_dataset")
        .agg(
            F.sum("count").alias("works"),
            F.sum(when(is_shared, col("count")).otherwise(0)).alias("shared"),
        )
        .withColumn("coverage", col("shared") / col("works"))
    )
