"""DuckDB SQL equivalents of the serving jobs."""

from plotseek.plans.inputs_sql import (
    BOOK_TEXTS,
    BOOKS,
    RANKING,
    REQUEST_TEXTS,
    REQUESTS,
    WEIGHTS,
    build_analysis_ctes,
    build_statement,
)

_ANALYSED_BOOKS_AND_REQUESTS = (
    f"{REQUESTS},{build_analysis_ctes(BOOK_TEXTS, REQUEST_TEXTS)}"
)

HITS = f"""{_ANALYSED_BOOKS_AND_REQUESTS},{WEIGHTS},{RANKING},
hits AS (
    SELECT request_id, rank, ranked.dataset, doc_id, title, author, link, similarity, score
    FROM ranked JOIN requests ON id = request_id JOIN books USING (doc_id) WHERE rank <= top_n)"""

SEARCH_ONE_QUERY = build_statement(
    BOOKS,
    build_analysis_ctes(
        BOOK_TEXTS, "SELECT 'query', '500', 0, 0, min_by(q, query_id) FROM plot_queries"
    ),
    WEIGHTS,
    RANKING,
    """
SELECT rank, doc_id, title, author, link, similarity
FROM ranked JOIN books USING (doc_id) WHERE rank <= 10""",
)

VALIDATE_REQUESTS = build_statement(
    REQUESTS, "SELECT * EXCLUDE (received_at) FROM requests"
)

QUERY_TERMS = build_statement(
    build_analysis_ctes(
        "SELECT DISTINCT 'query', '', request_id, 0, q FROM search_requests"
    ),
    "SELECT id AS request_id, term, n FROM terms",
)

QUERY_VECTORS = build_statement(
    _ANALYSED_BOOKS_AND_REQUESTS,
    WEIGHTS,
    """
SELECT id AS request_id, feature, dataset, tf, seen, weight, norm
FROM weights JOIN vectors USING (kind, dataset, id) WHERE kind = 'query'""",
)

SEARCH_BATCH = build_statement(HITS, "SELECT * EXCLUDE (score) FROM hits")

RESULT_CARDS = """
SELECT probe_id, place::INT AS place,
    if(hit.rank BETWEEN 0 AND 9, '0', '') || hit.rank::VARCHAR AS rank_label,
    coalesce(nullif(hit.title, ''), 'Unknown title') AS title,
    coalesce(nullif(hit.author, ''), 'Unknown author') AS author,
    nullif(hit.link, '') AS link,
    if(NOT isnan(hit.similarity) AND hit.similarity > 0, least(hit.similarity * 100, 100), 0)
        AS match_pct,
    round(match_pct::VARCHAR::DECIMAL(38, 30), 1)::VARCHAR || '% match' AS match_label
FROM (
    SELECT probe_id, unnest(results) AS hit, generate_subscripts(results, 1) AS place
    FROM (SELECT DISTINCT ON (probe_id) * FROM probe_log))"""

POPULAR_QUERIES = build_statement(
    REQUESTS,
    build_analysis_ctes(REQUEST_TEXTS),
    """
signatures AS (
    SELECT id AS request_id, string_agg(stem, ' ' ORDER BY stem) AS signature
    FROM tokens JOIN stems USING (token) GROUP BY ALL)""",
    """
SELECT dataset,
    row_number() OVER (PARTITION BY dataset ORDER BY count(*) DESC, signature)::INT AS rank,
    signature, count(*) AS requests, count(DISTINCT q) AS wordings,
    count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share
FROM signatures JOIN requests USING (request_id) GROUP BY dataset, signature QUALIFY rank <= 20""",
)

UNKNOWN_QUERY_TERMS = build_statement(
    _ANALYSED_BOOKS_AND_REQUESTS,
    "known AS (SELECT DISTINCT dataset, term, feature FROM terms WHERE kind = 'book')",
    """
SELECT t.dataset, term, count(*) AS requests, min(received_at) AS first_seen,
    max(received_at) AS last_seen,
    bool_or(EXISTS (FROM known k WHERE k.dataset = t.dataset AND k.feature = t.feature)) AS collides
FROM terms t JOIN requests ON id = request_id AND kind = 'query'
WHERE NOT EXISTS (FROM known k WHERE k.dataset = t.dataset AND k.term = t.term)
GROUP BY t.dataset, term""",
)

SPELLING_SUGGESTIONS = build_statement(
    _ANALYSED_BOOKS_AND_REQUESTS,
    """
words AS (
    SELECT dataset, term, count(*) FILTER (kind = 'query') AS requests,
        (sum(n) FILTER (kind = 'book'))::BIGINT AS occurrences
    FROM terms GROUP BY ALL)""",
    """
SELECT DISTINCT ON (dataset, asked.term)
    dataset, asked.term, asked.requests, known.term AS suggestion, known.occurrences
FROM words asked JOIN words known USING (dataset)
WHERE asked.occurrences IS NULL AND known.occurrences > 0
    AND levenshtein(asked.term, known.term) = 1
ORDER BY known.occurrences DESC, suggestion""",
)

BOOK_EXPOSURE = build_statement(
    HITS,
    """
SELECT doc_id, books.dataset, books.title, count(*) FILTER (score > 0) AS shown,
    count(*) FILTER (score > 0 AND rank = 1) AS shown_first,
    min(rank) FILTER (score > 0) AS best_rank, count(*) FILTER (score = 0) AS filler
FROM books LEFT JOIN hits USING (doc_id) GROUP BY ALL""",
)
