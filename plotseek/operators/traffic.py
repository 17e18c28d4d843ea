"""Query analytics on validated requests: top queries, unknown terms and spelling suggestions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    overlay,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from plotseek.operators.analysis import Analyzer
from plotseek.operators.requests import filter_accepted
from plotseek.operators.scaling import Lookup, top_per_group, with_column_no_pushdown
from plotseek.workspace import materialize


def _count_distinct_queries(
    validated_requests: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Count accepted requests per dataset and query, then analyze each distinct query."""
    query_counts = (
        filter_accepted(validated_requests)
        .groupBy("dataset", "q")
        .agg(
            count("*").alias("requests"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    return with_column_no_pushdown(
        query_counts, "terms", analyzer.query_terms(col("q"))
    )


def get_top_queries(
    validated_requests: DataFrame, analyzer: Analyzer, limit: int
) -> DataFrame:
    """Return each dataset's top queries, grouped by sorted terms, with their share of requests."""
    signature_counts = materialize(
        _count_distinct_queries(validated_requests, analyzer)
        .filter(size("terms") > 0)
        .groupBy("dataset", array_join(sort_array("terms"), " ").alias("signature"))
        .agg(F.sum("requests").alias("requests"), count("*").alias("wordings"))
    )
    totals = signature_counts.groupBy("dataset").agg(F.sum("requests").alias("total"))
    ranked = top_per_group(
        signature_counts, ["dataset"], [desc("requests"), "signature"], limit
    )
    share = (col("requests") / col("total")).alias("share")
    return ranked.join(totals, "dataset").select(
        "dataset", "rank", "signature", "requests", "wordings", share
    )


def find_unknown_terms(
    validated_requests: DataFrame, analyzer: Analyzer, vocabulary: DataFrame
) -> DataFrame:
    """Return query terms missing from ``vocabulary``, flagging hash collisions with known terms."""
    query_terms = (
        _count_distinct_queries(validated_requests, analyzer)
        .withColumn("term", explode(array_distinct("terms")))
        .groupBy("dataset", "term")
        .agg(
            F.sum("requests").alias("requests"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    unknown = analyzer.with_feature(
        query_terms.join(vocabulary, ["dataset", "term"], "left_anti")
    )
    known_features = vocabulary.select(
        "dataset", "feature", lit(True).alias("collides")
    ).distinct()
    flagged = unknown.join(known_features, ["dataset", "feature"], "left")
    return flagged.drop("feature").fillna({"collides": False})


def suggest_spellings(unknown: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Suggest the most frequent ``vocabulary`` term at edit distance 1 from each unknown term.

    Two distinct words are at edit distance 1 if and only if they share a single-wildcard pattern.
    At most 27 words match a pattern, so the join on pattern hashes has no hot keys. There is no
    limit on word length. Frequency ties are broken alphabetically.
    """

    def with_patterns(terms: DataFrame, other_terms: DataFrame) -> DataFrame:
        # Words at edit distance 1 differ in length by at most 1, so longer terms cannot match.
        max_length = other_terms.agg(F.max(length("term"))).first()[0] or 0
        position = explode(sequence(lit(1), length("term") + 1))
        patterns = [
            overlay("term", lit("?"), "place", replace_len) for replace_len in (0, 1)
        ]
        exploded = terms.filter(length("term") <= max_length + 1).withColumn(
            "place", position
        )
        return exploded.withColumn("pattern", explode(array(*map(xxhash64, patterns))))

    unknown = materialize(unknown.withColumn("asked", xxhash64("term")))
    known_patterns = with_patterns(vocabulary, unknown).select(
        "dataset", "pattern", col("term").alias("suggestion"), "occurrences"
    )
    unknown_patterns = with_patterns(unknown, vocabulary).select(
        "dataset", "pattern", "asked"
    )
    matches = Lookup.measured(unknown_patterns).join_to(
        known_patterns, ["dataset", "pattern"], "suggestion"
    )
    top_matches = top_per_group(
        matches, ["dataset", "asked"], [desc("occurrences"), "suggestion"], 1
    )
    suggestions = top_matches.join(unknown, ["dataset", "asked"])
    return suggestions.select(
        "dataset", "term", "requests", "suggestion", "occurrences"
    )
