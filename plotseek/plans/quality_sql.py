"""DuckDB SQL equivalents of the search quality jobs."""

from plotseek.plans.inputs_sql import (
    BOOK_TEXTS,
    BOOKS,
    CSV_BOOKS,
    BASE_DATASET,
    RANKING,
    WHITESPACE_CHARS,
    VARIANT,
    WEIGHTS,
    build_analysis_ctes,
    build_staging_cte,
    build_statement,
    strip,
)


def _build_sample_cte(sample_key: str = "doc_id") -> str:
    return f"""
draws AS (
    SELECT dataset, row_number() OVER (
            PARTITION BY dataset ORDER BY md5('42:' || {sample_key}), doc_id)::INT AS draw,
        doc_id, {strip("title")} AS title, text
    FROM books)"""


def _build_excerpt_ctes(
    lengths: list[int], predicate: str = "true", sample_key: str = "doc_id"
) -> str:
    return f"""{_build_sample_cte(sample_key)},
excerpts AS (
    SELECT doc_id, query_words, dataset, title, least(len(words), query_words)::INT AS actual_words,
        if(len(words) > query_words, len(words) // 2 - query_words // 2, 0) AS skipped,
        coalesce(array_to_string(words[skipped + 1:skipped + query_words], ' '), '') AS excerpt
    FROM (
        SELECT *, regexp_extract_all(text, '[^{WHITESPACE_CHARS}]+') AS words, unnest({lengths}) AS query_words
        FROM draws WHERE {predicate}))"""


def _build_probe_ctes(
    lengths: list[int],
    predicate: str = "true",
    sample_key: str = "doc_id",
    **options: str,
) -> str:
    queries = "SELECT 'query', dataset, doc_id, query_words, excerpt FROM excerpts"
    return f"""
{_build_excerpt_ctes(lengths, predicate, sample_key)},
{build_analysis_ctes(BOOK_TEXTS, queries, **options)},{WEIGHTS},{RANKING},
probes AS (
    SELECT e.dataset, e.doc_id, query_words, e.title,
        min(rank) FILTER (rank <= 10 AND hit.title = e.title) AS rank,
        max(similarity) FILTER (rank <= 10 AND hit.title = e.title) AS similarity,
        min(rank) FILTER (rank <= 10 AND r.doc_id = e.doc_id) AS own_rank,
        coalesce(max(score) FILTER (r.doc_id = e.doc_id), 0) AS own_score,
        min_by(r.doc_id, rank) AS top_doc_id
    FROM excerpts e
    LEFT JOIN ranked r ON r.id = e.doc_id AND r.part = query_words AND r.dataset = e.dataset
    LEFT JOIN draws hit ON hit.doc_id = r.doc_id AND hit.dataset = r.dataset
    GROUP BY ALL)"""


def _build_comparison_ctes(variants: list[str], **options: str) -> str:
    return f"""{build_staging_cte("originals", "raw_books")},
books AS (SELECT * REPLACE (unnest({variants}) || '/' || dataset AS dataset) FROM originals),
{_build_probe_ctes([50], "draw <= 100", **options)},
compared AS (
    SELECT {BASE_DATASET} AS name, {VARIANT} AS variant, count(*) AS n,
        avg(coalesce(1 / rank, 0)) AS mrr, avg(own_score) AS mean_own_score,
        (SELECT count(DISTINCT term) FROM terms t WHERE t.dataset = p.dataset AND kind = 'book')
            AS terms,
        (SELECT count(*) FROM model m WHERE m.dataset = p.dataset) AS features,
        (SELECT count(*) FROM weights w WHERE w.dataset = p.dataset AND kind = 'book') AS postings
    FROM probes p GROUP BY p.dataset)"""


METRICS = """count(*) FILTER (rank = 1) / count(*) AS top1,
    count(*) FILTER (rank <= 5) / count(*) AS top5, avg(coalesce(1 / rank, 0)) AS mrr"""

SAMPLE_BOOKS = build_statement(
    BOOKS, _build_sample_cte(), "SELECT * EXCLUDE (text) FROM draws WHERE draw <= 10"
)

CENTER_EXCERPTS = build_statement(
    BOOKS,
    _build_excerpt_ctes([50, 200, 1000]),
    "SELECT doc_id, query_words, dataset, excerpt, actual_words FROM excerpts",
)

SELF_RETRIEVAL_RANKS = build_statement(
    BOOKS,
    _build_probe_ctes([50, 200, 1000], "draw <= 10"),
    "SELECT dataset, doc_id, query_words, title, rank, similarity FROM probes",
)

SELF_RETRIEVAL_METRICS = f"""
SELECT dataset, query_words, count(*) AS n, count(*) - count(rank) AS misses, {METRICS}
FROM ({SELF_RETRIEVAL_RANKS}) GROUP BY ALL"""

BOOK_FINDABILITY = build_statement(
    BOOKS,
    _build_probe_ctes([50]),
    "SELECT doc_id, dataset, own_rank AS rank, top_doc_id, own_score FROM probes",
)

FEATURE_COUNT_SWEEP = build_statement(
    _build_comparison_ctes(
        ["1000", "10000", "100000", "1000000"], num_features=f"{VARIANT}::INT"
    ),
    """
SELECT name AS dataset, variant::INT AS num_features, terms, features, n, mrr, mean_own_score
FROM compared""",
)

ANALYZER_COMPARISON = build_statement(
    _build_comparison_ctes(
        ["full", "unstemmed", "with_stop_words", "plain"],
        stop=f"{VARIANT} IN ('full', 'unstemmed')",
        stem=f"{VARIANT} IN ('full', 'with_stop_words')",
    ),
    "SELECT name AS dataset, variant, postings, n, mrr, mean_own_score FROM compared",
)

LOGGED_RANKS = f"""
logged AS (
    SELECT * REPLACE ({strip("title")} AS title), list_position(
        [{strip("coalesce(hit.title, '')")} FOR hit IN results[:10]], {strip("log.title")}) AS rank
    FROM (SELECT DISTINCT ON (probe_id) * FROM probe_log) log)"""

PROBE_RANKS = build_statement(
    LOGGED_RANKS,
    "SELECT probe_id, eval_id, dataset, title, query_words, rank FROM logged",
)

PROBE_METRICS = build_statement(
    LOGGED_RANKS,
    f"""
SELECT eval_id, dataset, query_words, count(*) AS n, count(*) - count(results) AS failed, {METRICS}
FROM logged GROUP BY ALL""",
)

PROBE_MISSES = build_statement(
    LOGGED_RANKS,
    """
SELECT probe_id, eval_id, dataset, title, query_words,
    if(results IS NULL, 'failed', if(len(results) = 0, 'no_hits', 'outside_top_10')) AS reason,
    results[1].title AS top_title, results[1].similarity AS top_similarity
FROM logged WHERE rank IS NULL""",
)

EVALUATE_CSV_CORPUS = build_statement(
    f"""
books AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY file_id, record_no) AS doc_id
    FROM ({build_statement(CSV_BOOKS, "FROM books")}))""",
    _build_probe_ctes([50, 200, 1000], "draw <= 10", "file_id || ':' || record_no"),
    """
SELECT file_id, record_no, query_words, probes.dataset, probes.title, rank, similarity
FROM probes JOIN books USING (doc_id)""",
)
