"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

Each job returns one row per input row, with counts and digests that make runs easy to compare.
The underlying operators return the full texts, spans and token ids.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from plotseek.llm.boilerplate import drop_boilerplate, host_of, visible_text
from plotseek.llm.chosen_path import link_near_duplicates
from plotseek.llm.decontamination import mark_contamination
from plotseek.llm.lattice import link_similar_vectors
from plotseek.llm.license_templates import COMMON_NAMES, TEMPLATES
from plotseek.llm.licenses import scan_licenses
from plotseek.llm.line_quality import LineModel, fit_line_model, score_quality
from plotseek.llm.mixing import round_robin_weights, mix_sources
from plotseek.llm.secret_scan import (
    LEARNED_KIND,
    RULES,
    fit_secret_model,
    label_findings,
    scan_secrets,
)
from plotseek.llm.substrings import remove_repeated_passages
from plotseek.llm.token_archive import read_token_archive, write_token_archive
from plotseek.llm.tokenization import Vocabulary
from plotseek.workspace import generate_output_path

MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split, whose labels are never trained on."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def fit_quality_model(spark: SparkSession, data_dir: str) -> LineModel:
    """Train the line quality model on the labelled documents outside the holdout split."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_line_model(read_table(spark, data_dir, "documents"), train_labels)


def build_training_mix(docs: DataFrame, keep_unused: bool = False) -> DataFrame:
    """Build a training mix from ``docs`` using the production source weights and budget."""
    weighting = round_robin_weights(SOURCE_WEIGHTS)
    return mix_sources(
        docs, weighting, MIX_BUDGET, MAX_REPEATS, keep_unused=keep_unused
    )


def archive_tokens(
    docs: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` to a token archive, read it back and return a per-document summary.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    archive_path = out_dir or generate_output_path(docs.sparkSession, "tokens")
    write_token_archive(
        docs, Vocabulary.load(tokenizer_path, END_ID, by_word=True), archive_path
    )
    decoded = read_token_archive(docs.sparkSession, archive_path)
    return decoded.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans that occur in an earlier document and summarize the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def token_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write a new token archive and return each document's offset, token count and checksum."""
    return archive_tokens(
        read_table(spark, data_dir, "documents"), out_dir, tokenizer_dir
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, fit_quality_model(spark, data_dir))
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document adds to the training mix and its source's target."""
    mixed = build_training_mix(
        read_table(spark, data_dir, "documents"), keep_unused=True
    )
    per_document = mixed.groupBy("doc_id", "size", "source_size", "target")
    return per_document.agg((col("size") * count("copy")).alias("taken"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, using a model trained on the corpus's unambiguous findings.

    ``spans`` lists every finding as ``kind:start:end``. The counts and the digest cover only
    rule-based findings.
    """
    docs = read_table(spark, data_dir, "documents")
    scanned = scan_secrets(docs, fit_secret_model(label_findings(docs)))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_secrets(kind: str) -> Column:
        return size(F.filter("secrets", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    rule_spans = F.filter("secrets", lambda span: span["kind"] != LEARNED_KIND)
    return scanned.select(
        "doc_id",
        *[count_secrets(rule.kind).alias(f"n_{rule.kind}") for rule in RULES],
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's visible text and remove per-host boilerplate lines."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        host_of(col("url")).alias("host"),
        visible_text(col("html")).alias("text"),
    )
    return drop_boilerplate(pages).select(
        "page_id", "host", "n_lines", "n_dropped", "text"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and connected component within its label."""
    linked = link_similar_vectors(
        read_table(spark, data_dir, "embeddings"), within="label"
    )
    return linked.select("vec_id", "n_links", "component_id", "kept")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, and the similarity of its best match.

    The ``base`` columns, ``first_word`` and ``last_word`` cover the three most common names only.
    """
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    common_indices = [TEMPLATES.index(template) for template in COMMON_NAMES]
    all_matches = col("licenses")
    common_matches = F.filter(
        all_matches, lambda match: match["template"].isin(common_indices)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(common_matches).cast("bigint").alias("n_base"),
        array_min(common_matches["start"]).cast("bigint").alias("first_word"),
        array_max(common_matches["start"]).cast("bigint").alias("last_word"),
        format_labels(common_matches).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        coalesce(array_max(all_matches["similarity"]), lit(0.0)).alias("score"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    linked = link_near_duplicates(read_table(spark, data_dir, "documents"))
    return linked.select("doc_id", "class_id", "n_links")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's overlap with the benchmark and the benchmark items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
