"""DuckDB reference queries for the corpus jobs."""

from plotseek.plans.inputs_sql import (
    ANALYSED_BOOKS,
    BOOK_TEXTS,
    BOOKS,
    WEIGHTS,
    build_analysis_ctes,
    build_statement,
    strip,
    tokenize_sql,
)

TOKENIZE_BOOKS = build_statement(
    BOOKS,
    rf"""
SELECT doc_id, dataset,
    trim(regexp_replace(lower(text), '[^a-z\t-\r ]', '', 'g'), ' ') AS text_clean,
    len({tokenize_sql("text")})::INT AS word_count,
    [word FOR word IN {tokenize_sql("text")} IF NOT list_contains(stop_list, word)] AS tokens
FROM books, (SELECT list(word) AS stop_list FROM stop_words)""",
)

STEM_VOCABULARY = build_statement(
    ANALYSED_BOOKS,
    """
SELECT token, stem, count(*) AS occurrences, count(DISTINCT id) AS books,
    count(*) OVER (PARTITION BY stem) AS forms
FROM tokens JOIN stems USING (token) GROUP BY token, stem""",
)

BOOK_TERMS = build_statement(
    ANALYSED_BOOKS, "SELECT id AS doc_id, term, dataset, n, feature FROM terms"
)

BOOK_KEYWORDS = build_statement(
    ANALYSED_BOOKS,
    WEIGHTS,
    """
SELECT id AS doc_id, row_number() OVER (PARTITION BY id ORDER BY weight DESC, term)::INT AS rank,
    dataset, term, weight
FROM (
    SELECT *, (n * ln((num_docs + 1) / (count(*) OVER (PARTITION BY dataset, term) + 1)))
        ::FLOAT::DOUBLE AS weight
    FROM terms JOIN sizes USING (dataset))
WHERE weight > 0 QUALIFY rank <= 10""",
)

HASH_COLLISIONS = build_statement(
    ANALYSED_BOOKS,
    WEIGHTS,
    """
SELECT dataset, feature, list(term ORDER BY term) AS terms, sum(n)::BIGINT AS occurrences,
    doc_freq, first(term ORDER BY n DESC, term) AS main_term
FROM (SELECT dataset, feature, term, sum(n) AS n FROM terms GROUP BY ALL)
JOIN model USING (dataset, feature) GROUP BY ALL HAVING count(*) > 1""",
)

ANALYZER_MISMATCH = build_statement(
    BOOKS,
    build_analysis_ctes(
        BOOK_TEXTS, "SELECT 'query', dataset, doc_id, 0, text FROM books"
    ),
    """
SELECT id AS doc_id, dataset, sum(b)::BIGINT AS as_book, sum(q)::BIGINT AS as_query,
    sum(greatest(b - q, 0))::BIGINT AS only_book, sum(greatest(q - b, 0))::BIGINT AS only_query
FROM (
    SELECT id, dataset, term, sum(if(kind = 'book', n, 0)) AS b, sum(if(kind = 'query', n, 0)) AS q
    FROM terms GROUP BY ALL)
GROUP BY ALL HAVING bool_or(b <> q)""",
)

CORPUS_PROFILE = build_statement(
    ANALYSED_BOOKS,
    f"""
SELECT dataset, count(*) AS books, count(DISTINCT author) AS authors,
    count(*) - count(link) AS without_link, count(*) - count(bookshelf) AS without_bookshelf,
    sum(len({tokenize_sql("text")}))::BIGINT AS words, coalesce(sum(n), 0)::BIGINT AS tokens,
    count(*) - count(n) AS termless, coalesce(max(n), 0) AS longest,
    (SELECT count(DISTINCT token) FROM tokens t WHERE t.dataset = books.dataset) AS distinct_tokens,
    (SELECT count(DISTINCT term) FROM terms t WHERE t.dataset = books.dataset) AS distinct_terms,
    (SELECT count(DISTINCT feature) FROM terms t WHERE t.dataset = books.dataset) AS features
FROM books LEFT JOIN (SELECT id AS doc_id, count(*) AS n FROM tokens GROUP BY ALL) USING (doc_id)
GROUP BY dataset""",
)

FREQUENT_TERMS_APPROX = build_statement(
    ANALYSED_BOOKS,
    """
SELECT dataset, term, (sum(sum(n)) OVER (PARTITION BY dataset))::BIGINT AS total,
    sum(n)::BIGINT AS estimate
FROM terms GROUP BY dataset, term QUALIFY estimate * 1000 >= total""",
)

AMBIGUOUS_TITLES = build_statement(
    BOOKS,
    f"""
SELECT dataset, {strip("title")} AS title, count(*) AS books, count(DISTINCT text) AS texts,
    count(DISTINCT author) AS authors, min(doc_id) AS first_doc_id
FROM books GROUP BY ALL HAVING count(*) > 1""",
)

DATASET_OVERLAP = build_statement(
    BOOKS,
    "held AS (SELECT DISTINCT dataset, book_id FROM books WHERE book_id IS NOT NULL)",
    """
SELECT own.dataset, other_dataset, count(*) AS works, count(other.book_id) AS shared,
    count(other.book_id) / count(*) AS coverage
FROM held own JOIN (SELECT DISTINCT dataset AS other_dataset FROM held) ON dataset <> other_dataset
LEFT JOIN held other ON other.dataset = other_dataset AND other.book_id = own.book_id
GROUP BY ALL""",
)
