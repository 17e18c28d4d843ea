"""DuckDB reference query for the exact nearest-neighbor search."""

from plotseek.plans.inputs_sql import BOOKS, INDEX, build_statement

BOOK_COSINES = f"""{BOOKS},{INDEX},
units AS (
    SELECT dataset, id, feature, weight / norm AS weight
    FROM weights JOIN vectors USING (dataset, id) WHERE weights.weight > 0),
cosines AS (
    SELECT one.id AS doc_id, dataset, other.id AS other_doc_id,
        sum(one.weight * other.weight)::FLOAT::DOUBLE AS score
    FROM units one JOIN units other USING (dataset, feature)
    WHERE one.id <> other.id GROUP BY ALL)"""

SIMILAR_BOOKS = build_statement(
    BOOK_COSINES,
    """
SELECT doc_id,
    row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, other_doc_id)::INT AS rank,
    dataset, other_doc_id, score
FROM cosines QUALIFY rank <= 5""",
)
