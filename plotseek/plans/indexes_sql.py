"""DuckDB reference queries for the index jobs. These always build the index from scratch."""

from plotseek.plans.inputs_sql import (
    BOOKS,
    BOOKS_BEFORE_AND_AFTER_EDITS,
    CSV_BOOKS,
    EDITED_BOOKS,
    INDEX,
    BASE_DATASET,
    VARIANT,
    WEIGHTS,
    build_analysis_ctes,
    build_statement,
)

BUILD_INDEX = build_statement(
    BOOKS,
    INDEX,
    """
SELECT doc_id, dataset, title, author, link, book_id, bookshelf,
    coalesce(indices, []) AS tfidf_indices, coalesce(numbers, []) AS tfidf_values
FROM books LEFT JOIN (
    SELECT id AS doc_id, list(feature ORDER BY feature) AS indices,
        list(weight ORDER BY feature) AS numbers
    FROM weights GROUP BY ALL) USING (doc_id)""",
)

INDEX_CSV_FILES = build_statement(
    CSV_BOOKS,
    build_analysis_ctes("SELECT 'book', dataset, file_id, record_no, text FROM books"),
    WEIGHTS,
    """
SELECT file_id, record_no, books.dataset, title, book_id, features, norm
FROM books JOIN vectors ON id = file_id AND part = record_no""",
)

_STATISTICS = """
    (SELECT count(*) FROM books b WHERE b.dataset = d.dataset) AS documents,
    (SELECT count(DISTINCT feature) FROM weights w WHERE w.dataset = d.dataset) AS features,
    (SELECT count(*) FROM weights w WHERE w.dataset = d.dataset) AS postings,
    (SELECT coalesce(sum(weight), 0) FROM weights w WHERE w.dataset = d.dataset) AS weight_sum"""

BUILD_KNOWN_DATASETS = build_statement(
    BOOKS,
    INDEX,
    f"""
SELECT dataset, if(source_rows = 0, 'missing_input', if(documents = 0, 'empty', 'built')) AS status,
    * EXCLUDE (dataset)
FROM (
    SELECT dataset, (SELECT count(*) FROM raw_books r WHERE r.dataset = d.dataset) AS source_rows,
        {_STATISTICS}
    FROM known_datasets d)""",
)

REBUILD_CHANGED_DATASETS = build_statement(
    EDITED_BOOKS,
    INDEX,
    f"""
SELECT dataset, rebuilt, {_STATISTICS}
FROM (
    SELECT dataset, bool_or(doc_id IN (SELECT doc_id FROM book_edits)) AS rebuilt
    FROM (SELECT dataset, doc_id FROM raw_books UNION SELECT dataset, doc_id FROM book_edits)
    GROUP BY dataset) d""",
)

UPDATE_INDEX_INCREMENTALLY = build_statement(
    EDITED_BOOKS,
    INDEX,
    """
SELECT doc_id, books.dataset, title, edit_id IS NOT NULL AS edited, features, weight_sum, norm
FROM books JOIN vectors ON id = doc_id""",
)

RESUME_INTERRUPTED_BUILD = build_statement(
    BOOKS_BEFORE_AND_AFTER_EDITS,
    INDEX,
    f"""
SELECT if({VARIANT} = 'before', 'stopped', 'resumed') AS stage, {BASE_DATASET} AS dataset,
    num_docs AS documents,
    (SELECT sum(weight_sum) FROM vectors v WHERE v.dataset = sizes.dataset) AS weight_sum,
    num_docs AS model_documents,
    (SELECT coalesce(sum(idf), 0) FROM model m WHERE m.dataset = sizes.dataset) AS idf_sum
FROM sizes""",
)

STORED_INDEX_STATUS = build_statement(
    BOOKS,
    """
SELECT dataset, count(doc_id) AS documents, count(doc_id) > 0 AS idf_model,
    count(doc_id) > 0 AND preload AS loaded
FROM known_datasets LEFT JOIN books USING (dataset) GROUP BY dataset, preload""",
)

FIT_IDF = build_statement(BOOKS, INDEX, "SELECT * FROM model")

INVERTED_INDEX = build_statement(
    BOOKS,
    INDEX,
    """
SELECT dataset, feature, id AS doc_id, tf, weight, norm
FROM weights JOIN vectors USING (dataset, id)""",
)

IDF_DRIFT = build_statement(
    BOOKS_BEFORE_AND_AFTER_EDITS,
    INDEX,
    f"""
both_sizes AS (
    SELECT {BASE_DATASET} AS name, max(if({VARIANT} = 'before', num_docs, 0)) AS docs_before,
        max(if({VARIANT} = 'after', num_docs, 0)) AS docs_after
    FROM sizes GROUP BY ALL),
both_models AS (
    SELECT {BASE_DATASET} AS name, feature, max(idf) FILTER ({VARIANT} = 'before') AS was,
        max(idf) FILTER ({VARIANT} = 'after') AS now
    FROM model GROUP BY ALL)""",
    """
SELECT name AS dataset, docs_before, docs_after, count(feature) - count(was) AS features_added,
    count(feature) - count(now) AS features_lost, count(now - was) AS features_kept,
    avg(abs(now - was)) AS mean_change, max(abs(now - was)) AS max_change
FROM both_sizes LEFT JOIN both_models USING (name) GROUP BY ALL""",
)
