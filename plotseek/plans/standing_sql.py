"""DuckDB SQL reference queries for the standing-query jobs."""

from plotseek.plans.inputs_sql import (
    BOOK_TEXTS,
    BOOKS,
    BOOKS_BEFORE_AND_AFTER_EDITS,
    BASE_DATASET,
    RANKING,
    STANDING_QUERY_TEXTS,
    VARIANT,
    WEIGHTS,
    build_analysis_ctes,
    build_statement,
)

_SEARCH = f"""{build_analysis_ctes(BOOK_TEXTS, STANDING_QUERY_TEXTS)},{WEIGHTS},{RANKING},
units AS (
    SELECT kind, dataset, id, feature, weight / norm AS weight
    FROM weights JOIN vectors USING (kind, dataset, id) WHERE weights.weight > 0)"""

SEARCH_QUERY_BATTERY = build_statement(
    BOOKS,
    _SEARCH,
    """
SELECT id AS query_id, dataset, rank, doc_id, title, author, similarity
FROM ranked JOIN books USING (dataset, doc_id) WHERE rank <= 10""",
)

COSINE_SCORES = build_statement(
    BOOKS,
    _SEARCH,
    "SELECT id AS query_id, doc_id, dataset, dot, cosine AS score FROM ranked WHERE dot > 0",
)

EXPLAIN_HITS = build_statement(
    BOOKS,
    _SEARCH,
    """
SELECT r.id AS query_id, r.dataset, rank, q.feature, doc_id, list(t.term ORDER BY t.term) AS terms,
    q.weight * b.weight AS contribution, count(held.term) = 0 AS collision_only
FROM ranked r
JOIN units q ON q.kind = 'query' AND q.id = r.id AND q.dataset = r.dataset
JOIN units b ON b.kind = 'book' AND b.id = doc_id AND b.feature = q.feature
JOIN terms t ON t.kind = 'query' AND t.id = r.id AND t.dataset = r.dataset AND t.feature = q.feature
LEFT JOIN terms held ON held.kind = 'book' AND held.id = doc_id AND held.term = t.term
WHERE rank <= 10 GROUP BY ALL""",
)

SEARCH_ALL_DATASETS = build_statement(
    BOOKS,
    _SEARCH,
    """
SELECT id AS query_id, row_number() OVER (PARTITION BY id ORDER BY score DESC, doc_id)::INT AS rank,
    dataset, doc_id, book_id, title, score
FROM (
    SELECT * EXCLUDE (rank) FROM ranked JOIN books USING (dataset, doc_id)
    WHERE dot > 0 AND dataset IN (SELECT dataset FROM known_datasets)
    QUALIFY book_id IS NULL
        OR row_number() OVER (PARTITION BY id, book_id ORDER BY score DESC, doc_id) = 1)
QUALIFY rank <= 10""",
)

SEARCH_BY_BOOKSHELF = build_statement(
    BOOKS,
    _SEARCH,
    """
SELECT id AS query_id, dataset, shelf AS bookshelf,
    row_number() OVER (PARTITION BY id, dataset, shelf ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, title, score, count(*) OVER (PARTITION BY id, dataset, shelf) AS matches
FROM (
    SELECT * EXCLUDE (rank), coalesce(bookshelf, '') AS shelf
    FROM ranked JOIN books USING (dataset, doc_id) WHERE dot > 0)
QUALIFY rank <= 3""",
)

SEARCH_BM25 = build_statement(
    BOOKS,
    _SEARCH,
    """
held AS (
    SELECT dataset, id AS doc_id, term, n, num_docs,
        count(*) OVER (PARTITION BY dataset, term) AS df, sum(n) OVER (PARTITION BY id) AS size,
        sum(n) OVER (PARTITION BY dataset) / num_docs AS mean_size
    FROM terms JOIN sizes USING (dataset) WHERE kind = 'book'),
scored AS (
    SELECT id AS query_id, dataset, doc_id, sum(ln(1 + (num_docs - df + 0.5) / (df + 0.5))
        * 2.2 * held.n / (held.n + 1.2 * (0.25 + 0.75 * size / mean_size)))::FLOAT::DOUBLE AS score
    FROM terms JOIN held USING (dataset, term) WHERE kind = 'query' GROUP BY ALL)""",
    """
SELECT query_id, dataset,
    row_number() OVER (PARTITION BY query_id, dataset ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scored QUALIFY rank <= 10""",
)


def _build_feedback_ctes(cte_name: str, previous_cte: str) -> str:
    return f"""
{cte_name}_queries AS (
    SELECT id, dataset, feature, sum(weight) AS weight,
        sqrt(sum(sum(weight) ** 2) OVER (PARTITION BY id, dataset)) AS norm
    FROM (
        SELECT id, dataset, feature, weight FROM units WHERE kind = 'query'
        UNION ALL
        SELECT best.id, best.dataset, feature, 0.75 * weight / found
        FROM (
            SELECT *, count(*) OVER (PARTITION BY id, dataset) AS found
            FROM {previous_cte} WHERE rank <= 5 AND score > 0) best
        JOIN units ON kind = 'book' AND units.id = doc_id)
    GROUP BY id, dataset, feature),
{cte_name} AS (
    SELECT q.id, dataset, b.id AS doc_id, sum(q.weight * b.weight / norm)::FLOAT::DOUBLE AS score,
        row_number() OVER (PARTITION BY q.id, dataset ORDER BY score DESC, b.id)::INT AS rank
    FROM {cte_name}_queries q JOIN units b USING (dataset, feature)
    WHERE kind = 'book' GROUP BY q.id, dataset, b.id)"""


SEARCH_WITH_FEEDBACK = build_statement(
    BOOKS,
    _SEARCH,
    _build_feedback_ctes("once", "ranked"),
    _build_feedback_ctes("twice", "once"),
    """
SELECT id AS query_id, dataset, twice.rank, doc_id, twice.score, ranked.score AS initial_score
FROM twice JOIN ranked USING (id, dataset, doc_id) WHERE twice.rank <= 10""",
)

RANKING_SHIFT = build_statement(
    BOOKS_BEFORE_AND_AFTER_EDITS,
    _SEARCH,
    f"""
SELECT *, CASE WHEN rank_before IS NULL THEN 'entered' WHEN rank_after IS NULL THEN 'left'
    ELSE ['up', 'same', 'down'][sign(rank_after - rank_before) + 2] END AS movement
FROM (
    SELECT id AS query_id, {BASE_DATASET} AS dataset, doc_id,
        max(rank) FILTER ({VARIANT} = 'before') AS rank_before,
        max(rank) FILTER ({VARIANT} = 'after') AS rank_after
    FROM ranked WHERE rank <= 10 GROUP BY ALL)""",
)

SEARCH_DOCUMENTS = build_statement(
    build_analysis_ctes(
        "SELECT 'book', '', doc_id, 0, text FROM documents WHERE text IS NOT NULL",
        "SELECT 'query', '', item_id, 0, text FROM benchmark",
    ),
    WEIGHTS,
    RANKING,
    "SELECT id AS item_id, rank, doc_id, similarity FROM ranked WHERE rank <= 10",
)
