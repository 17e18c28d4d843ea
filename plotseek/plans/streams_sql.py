"""DuckDB SQL batch queries that compute the final output tables of the streaming jobs."""

from plotseek.plans.indexes_sql import FIT_IDF
from plotseek.plans.inputs_sql import (
    BOOK_TEXTS,
    BOOKS,
    CSV_BOOKS,
    EDITED_BOOKS,
    REQUESTS,
    STANDING_QUERY_TEXTS,
    WEIGHTS,
    build_analysis_ctes,
    build_staging_cte,
    build_statement,
)
from plotseek.plans.quality_sql import LOGGED_RANKS, METRICS
from plotseek.plans.serving_sql import HITS

_BOOK_FIELDS = (
    "dataset, title, author, link, book_id, bookshelf, length(text)::INT AS text_length"
)

STREAM_CORPUS_FILES = build_statement(
    CSV_BOOKS, f"SELECT file_id, record_no, {_BOOK_FIELDS} FROM books"
)

STREAM_BOOK_EDITS = build_statement(
    EDITED_BOOKS, f"SELECT doc_id, {_BOOK_FIELDS}, edit_id FROM books"
)

STREAM_IDF = FIT_IDF

SEARCH_STREAM = build_statement(
    HITS,
    """
SELECT request_id, coalesce(rank, 0) AS rank, status, requests.dataset, doc_id, title, similarity
FROM requests LEFT JOIN hits USING (request_id)""",
)

STREAM_NEW_BOOK_MATCHES = build_statement(
    BOOKS,
    build_staging_cte(
        "versions", "(SELECT DISTINCT * FROM book_edits WHERE NOT deleted)"
    ),
    build_analysis_ctes(
        BOOK_TEXTS,
        STANDING_QUERY_TEXTS,
        "SELECT 'edit', dataset, edit_id, 0, text FROM versions",
    ),
    WEIGHTS,
    "sized AS (SELECT * FROM weights JOIN vectors USING (kind, dataset, id, part) WHERE norm > 0)",
    """
SELECT edit_id, q.id AS query_id, doc_id, e.dataset, title,
    sum(e.weight * q.weight / (e.norm * q.norm))::FLOAT::DOUBLE AS score
FROM sized e JOIN sized q USING (dataset, feature) JOIN versions ON e.id = edit_id
WHERE e.kind = 'edit' AND q.kind = 'query' GROUP BY ALL HAVING score >= 0.05""",
)

STREAM_REQUEST_COUNTS = build_statement(
    REQUESTS,
    """
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
    coalesce(known.dataset, '') AS dataset, status, count(*) AS requests,
    sum(top_n)::BIGINT AS hits_wanted
FROM requests LEFT JOIN known_datasets known ON known.dataset = requests.dataset GROUP BY ALL""",
)

STREAM_LATENCY = """
SELECT to_timestamp((floor(epoch(measured_at) / 900) - back) * 900) AS window_start, dataset,
    count(*) AS requests, count(*) - count(seconds) AS failed, avg(seconds) AS mean_s,
    max(seconds) AS max_s
FROM (SELECT DISTINCT *, if(isfinite(time_s), time_s, NULL) AS seconds FROM timing_log),
    range(4) quarters(back)
GROUP BY ALL"""

STREAM_PROBE_METRICS = build_statement(
    LOGGED_RANKS,
    f"""
SELECT make_timestamp(epoch_us(answered_at))::DATE AS probe_date, dataset, query_words,
    count(*) AS n, {METRICS}
FROM logged GROUP BY ALL""",
)
