"""Spherical k-means over all datasets at once, with the centroids stored in a DataFrame.

MLlib's k-means would need one run per dataset, and its initialization depends on partitioning.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    collect_list,
    get,
    lit,
    max_by,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from plotseek.errors import NotConvergedError
from plotseek.functions.vectors import ratio_or_zero
from plotseek.learning.matrices import (
    PLACED_BOOK,
    cached_vectors,
    in_parts,
    to_books,
    to_features,
)
from plotseek.operators.indexing import (
    BOOK_KEY,
    IdfModel,
    Index,
    compute_dataset_sizes,
    explode_normalized_weights,
)
from plotseek.operators.pairs import hit_sort_keys
from plotseek.operators.scaling import (
    collect_small_table,
    list_datasets,
    top_per_group,
    union_all,
)
from plotseek.operators.sharded_search import scanned_top_matches
from plotseek.workspace import materialize, create_local_dataframe

_CANDIDATES_PER_CLUSTER = 5


class Clustering(NamedTuple):
    """Each book's ``cluster_id`` and ``similarity``, and each centroid's feature weights."""

    members: DataFrame
    centres: DataFrame


def cluster(
    index: Index, k: int, tolerance: float = 0.03, max_iterations: int = 50
) -> Clustering:
    """Group each dataset's books into ``k`` clusters by cosine similarity.

    A dataset has converged, and is excluded from later iterations, once the fraction of its books
    that are closer to another centroid is at most ``tolerance``.
    """
    with cached_vectors(index) as vectors:
        scored = _compare_with_centroids(
            vectors, _init_assignments(vectors, k), k, index.model
        )
        active_datasets, converged = index.datasets, []
        for _ in range(max_iterations):
            is_active = col("dataset").isin(active_datasets)
            converged.append(scored.filter(~is_active))
            reassigned = scored.filter(is_active).select(
                *BOOK_KEY, col("next_id").alias("cluster_id")
            )
            scored = _compare_with_centroids(
                vectors.filter(is_active), reassigned, k, index.model
            )
            misassignment_rate = avg(col("misplaced").cast("int")).alias("share")
            rates_by_dataset = scored.groupBy("dataset").agg(misassignment_rate)
            active_datasets = list_datasets(
                rates_by_dataset.filter(col("share") > tolerance)
            )
            if not active_datasets:
                break
        else:
            raise NotConvergedError(
                f"The clusters of {active_datasets} have not settled."
            )

        # Round because the least significant digits depend on summation order.
        similarity = F.round("similarity", 10).alias("similarity")
        assignments = union_all([*converged, scored]).select(
            *BOOK_KEY, "cluster_id", similarity
        )
        partitioned = in_parts(assignments, index.model).hint("shuffle_hash")
        centroids = (
            explode_normalized_weights(
                vectors.join(partitioned, PLACED_BOOK), "cluster_id"
            )
            .groupBy("dataset", "cluster_id", "feature")
            .agg(F.sum("weight").alias("weight"))
        )
        return Clustering(assignments, materialize(centroids))


def _init_assignments(vectors: DataFrame, k: int) -> DataFrame:
    """Build initial cluster assignments from seed candidates sampled by hash.

    Each book is matched to its nearest candidate. Only books matched to the ``k`` candidates with
    the highest total similarity in their dataset are assigned.
    """
    unit_vector = transform(
        "weights", lambda weight: (weight / col("norm")).cast("float")
    )
    deduped = vectors.groupBy(
        "dataset", xxhash64("features", unit_vector).alias("ticket")
    ).agg(F.min("doc_id").alias("doc_id"))
    sampled = top_per_group(
        deduped, ["dataset"], ["ticket"], _CANDIDATES_PER_CLUSTER * k
    )
    candidates = materialize(vectors.join(sampled, BOOK_KEY, "left_semi"))
    queries = vectors.withColumnRenamed("doc_id", "member").withColumn("top_n", lit(1))
    matches = scanned_top_matches(
        queries, ["member"], candidates, compute_dataset_sizes(candidates), 1
    )
    nearest = materialize(matches)
    candidate_scores = nearest.groupBy(BOOK_KEY).agg(
        F.sum("score").cast("float").alias("score")
    )
    seeds = top_per_group(candidate_scores, ["dataset"], hit_sort_keys(), k)
    seed_clusters = seeds.select(*BOOK_KEY, (col("rank") - 1).alias("cluster_id"))
    # Safe to broadcast: at most k rows per dataset.
    assignments = nearest.join(broadcast(seed_clusters), BOOK_KEY)
    return assignments.select(col("member").alias("doc_id"), "dataset", "cluster_id")


def _compare_with_centroids(
    vectors: DataFrame, assignments: DataFrame, k: int, model: IdfModel
) -> DataFrame:
    """Compute each book's centroid ``similarity``, ``misplaced`` flag and ``next_id`` cluster.

    The member closest to each centroid (its anchor) is never reassigned, preventing empty clusters.
    """
    one_hot = transform(
        sequence(lit(0), lit(k - 1)), lambda j: (j == col("cluster_id")).cast("double")
    )
    assignments = in_parts(assignments, model)
    centroids = to_features(vectors, assignments.withColumn("row", one_hot), k, model)
    products = to_books(vectors, centroids, k, model)
    dot_products = materialize(
        products.join(assignments, PLACED_BOOK, "left").drop("part")
    )

    # A centroid is the sum of its members, so their dot products with it sum to its squared norm.
    assigned_dot = get("row", "cluster_id")
    cluster_stats = (
        dot_products.filter(col("cluster_id").isNotNull())
        .groupBy("dataset", "cluster_id")
        .agg(
            sqrt(F.sum(assigned_dot)).alias("length"),
            max_by("doc_id", struct(assigned_dot.cast("float"), "doc_id")).alias(
                "anchor"
            ),
        )
        .groupBy("dataset")
        .agg(
            sort_array(collect_list(struct("cluster_id", "length", "anchor"))).alias(
                "all"
            )
        )
    )
    stats_rows = [
        row.asDict(recursive=True).values()
        for row in collect_small_table(cluster_stats)
    ]
    local_stats = create_local_dataframe(
        dot_products.sparkSession, stats_rows, cluster_stats.schema.toDDL()
    )

    cosines = col("cosines").cast("array<float>")
    nearest_id = (array_position(cosines, array_max(cosines)) - 1).cast("int")
    should_reassign = col("misplaced") & ~array_contains("all.anchor", col("doc_id"))
    return (
        dot_products.join(broadcast(local_stats), "dataset")
        .withColumn("cosines", zip_with("row", "all.length", ratio_or_zero))
        .withColumn("similarity", get("cosines", "cluster_id"))
        .withColumn(
            "misplaced", ~get(cosines, "cluster_id").eqNullSafe(array_max(cosines))
        )
        .withColumn(
            "next_id", when(should_reassign, nearest_id).otherwise(col("cluster_id"))
        )
        .drop("row", "all", "cosines")
    )
