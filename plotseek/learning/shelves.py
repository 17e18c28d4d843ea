"""A classifier that predicts a bookshelf from a book's terms.

Uses complement naive Bayes on binary features, which is robust to class imbalance and some label
noise. The model is a DataFrame with one row per observed (shelf, feature) pair, so it scales to any
number of shelves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    ln,
    log1p,
    min_by,
    size,
    struct,
)

from plotseek.operators.scaling import Lookup, repartition_by, top_per_group
from plotseek.workspace import materialize


def fit_shelf_model(train_df: DataFrame, num_features: int) -> DataFrame:
    """Fit a model that predicts ``bookshelf`` from ``features``.

    A book's score for a shelf is the sum of its features' ``evidence``, plus the shelf's ``bias``
    times the book's feature count. ``books`` is the number of training books on the shelf.
    """
    counts = materialize(
        train_df.select("bookshelf", explode_outer("features").alias("feature"))
        .groupBy("bookshelf", "feature")
        .agg(count("feature").alias("here"))
    )
    total = counts.agg(F.sum("here")).first()[0] or 0
    feature_totals = counts.groupBy("feature").agg(F.sum("here").alias("anywhere"))
    bias = _to_fixed_point(ln(total - F.sum(size("features")) + num_features))
    shelf_stats = train_df.groupBy("bookshelf").agg(
        bias.alias("bias"), count("*").alias("books")
    )
    joined = Lookup.measured(feature_totals).join_to(
        counts, ["feature"], "bookshelf", "left"
    )
    joined = Lookup.measured(shelf_stats).join_to(joined, ["bookshelf"], "feature")
    evidence = _to_fixed_point(log1p("anywhere") - log1p(col("anywhere") - col("here")))
    return joined.select(
        "feature", "bookshelf", evidence.alias("evidence"), "bias", "books"
    )


def predict_shelves(books: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``predicted`` shelf. Books with no known features fall back to the largest shelf."""
    lookup = Lookup.measured(model)
    majority_shelf = lookup.table.agg(
        min_by("bookshelf", struct(-col("books"), "bookshelf"))
    )
    book_features = repartition_by(books, "doc_id").select(
        "doc_id", size("features").alias("size"), explode("features").alias("feature")
    )
    scores = (
        lookup.join_to(book_features, ["feature"], "doc_id")
        .groupBy("doc_id", col("bookshelf").alias("predicted"))
        .agg((F.sum("evidence") + F.max(col("bias") * col("size"))).alias("score"))
    )
    top_shelves = top_per_group(scores, ["doc_id"], [desc("score"), "predicted"], 1)
    predictions = books.join(
        top_shelves.select("doc_id", "predicted"), "doc_id", "left"
    )
    return predictions.withColumn(
        "predicted", coalesce("predicted", lit(majority_shelf.first()[0]))
    )


def _to_fixed_point(log_odds: Column) -> Column:
    """Convert to a fixed-point integer (scaled by 1e9) so that sums do not depend on row order."""
    return F.round(log_odds * 1e9).cast("bigint")
