"""DuckDB SQL equivalents of the ingest jobs."""

from plotseek.plans.inputs_sql import (
    BOOK_ID,
    BOOKS,
    CSV_BOOKS,
    CSV_RECORDS,
    EDITED_BOOKS,
    has_value_sql,
    build_statement,
)

READ_CORPUS_CSV = build_statement(CSV_RECORDS, "SELECT * FROM csv_records")

AUDIT_CORPUS_FILES = build_statement(
    CSV_BOOKS,
    """
SELECT file_id, dataset, status,
    if(status IN ('ok', 'bad_header'), coalesce(array_to_string(
        [name FOR name IN ['Title', 'Author', 'Link', 'ID', 'Bookshelf', 'Text']
            IF NOT list_contains(header, name)], ','), ''), NULL) AS absent_columns,
    (SELECT count(*) FROM csv_records r WHERE r.file_id = files.file_id) AS records,
    (SELECT count(*) FROM books b WHERE b.file_id = files.file_id) AS books
FROM files""",
)

VALIDATE_SOURCE_ROWS = f"""
WITH records AS (SELECT *, NOT ({has_value_sql("title")} AND {has_value_sql("text")}) AS dropped FROM raw_books)
SELECT doc_id, 'missing_title' AS problem, dataset, title AS raw_value, dropped
FROM records WHERE NOT {has_value_sql("title")}
UNION ALL SELECT doc_id, 'missing_text', dataset, text, dropped
FROM records WHERE NOT {has_value_sql("text")}
UNION ALL SELECT doc_id, 'bad_id', dataset, source_id, dropped
FROM records WHERE {has_value_sql("source_id")} AND {BOOK_ID} IS NULL"""

_BOOK_COLUMNS = "doc_id, dataset, title, author, link, book_id, bookshelf, text"

STAGE_BOOKS = build_statement(BOOKS, f"SELECT {_BOOK_COLUMNS} FROM books")

MERGE_BOOK_EDITS = build_statement(
    EDITED_BOOKS, f"SELECT {_BOOK_COLUMNS}, edit_id FROM books"
)

CONVERT_STAGED_BOOKS = build_statement(
    BOOKS,
    """
SELECT unnest(['parquet', 'orc', 'json', 'csv']) AS format, doc_id, dataset, title, author, link,
    book_id, bookshelf, md5(text) AS text_md5
FROM books""",
)
