"""Shared common table expressions (CTEs) for building the jobs' DuckDB statements.

Where possible, they use a different approach from the Spark code: the stemmer uses region offsets,
the hash is implemented in SQL, and search scores every book. The text analysis steps read from
``texts(kind, dataset, id, part, text)``, where rows of kind 'book' form the corpus.
"""

from plotseek.functions import stemming
from plotseek.functions.fields import MISSING_MARKERS

WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x{85}\p{Z}"


def build_statement(*parts: str) -> str:
    """Combine CTEs and a final query into a single statement."""
    *ctes, query = parts
    return f"WITH {','.join(ctes)}\n{query}"


def strip(text: str) -> str:
    """Return a SQL expression that trims leading and trailing whitespace from ``text``."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def _format_sql_list(words) -> str:
    return ", ".join(f"'{word}'" for word in words)


def has_value_sql(column: str) -> str:
    """Return a SQL predicate testing that ``column`` is neither null nor a missing-value marker."""
    return f"coalesce({column} NOT IN ({_format_sql_list(MISSING_MARKERS)}), false)"


BOOK_ID = r"""CASE WHEN regexp_full_match(source_id, ' *[+-]?[0-9]+(\.[0-9]+)? *')
    THEN try_cast(split_part(source_id, '.', 1) AS BIGINT) END"""


def build_staging_cte(name: str, source: str) -> str:
    """Build a CTE called ``name`` with the complete records from ``source``, normalized."""
    return f"""
{name} AS (
    SELECT * EXCLUDE (source_id) REPLACE (
            if({has_value_sql("author")}, author, NULL) AS author,
            if({has_value_sql("link")}, link, NULL) AS link,
            if({has_value_sql("bookshelf")}, bookshelf, NULL) AS bookshelf),
        {BOOK_ID} AS book_id
    FROM {source} WHERE {has_value_sql("title")} AND {has_value_sql("text")})"""


BOOKS = build_staging_cte("books", "raw_books")

EDITED_RECORDS = """
edited_records AS (
    SELECT * FROM raw_books WHERE doc_id NOT IN (SELECT doc_id FROM book_edits)
    UNION ALL BY NAME
    SELECT * EXCLUDE (edited_at, deleted) FROM (
        SELECT DISTINCT ON (doc_id) * FROM book_edits ORDER BY doc_id, edited_at DESC, edit_id DESC)
    WHERE NOT deleted)"""

EDITED_BOOKS = f"{EDITED_RECORDS},{build_staging_cte('books', 'edited_records')}"

CSV_RECORDS = r"""
split_files AS (
    SELECT file_id, dataset, csv_text, [
        [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)]
        FOR line IN regexp_extract_all(
            regexp_replace(csv_text, '^\x{feff}', '') || chr(10), '((?:"[^"]*"|[^"\n])*?)\r?\n', 1)
        IF line <> ''] AS lines
    FROM corpus_files),
files AS (
    SELECT *, lines[1] AS header, CASE
        WHEN regexp_full_match(coalesce(csv_text, ''), '\x{feff}?(\r?\n)*') THEN 'empty'
        WHEN len(string_split(csv_text, '"')) % 2 = 0 THEN 'truncated'
        WHEN NOT list_has_all(header, ['Title', 'Text']) THEN 'bad_header'
        ELSE 'ok' END AS status
    FROM split_files),
csv_records AS (
    SELECT file_id, record_no::INT AS record_no, dataset,
        record[list_position(header, 'Title')] AS title,
        record[list_position(header, 'Author')] AS author,
        record[list_position(header, 'Link')] AS link,
        record[list_position(header, 'ID')] AS source_id,
        record[list_position(header, 'Bookshelf')] AS bookshelf,
        record[list_position(header, 'Text')] AS text
    FROM (
        SELECT file_id, dataset, header, unnest(lines[2:]) AS record,
            generate_subscripts(lines[2:], 1) AS record_no
        FROM files WHERE status = 'ok'))"""

CSV_BOOKS = f"{CSV_RECORDS},{build_staging_cte('books', 'csv_records')}"

_SHORT_SYLLABLE_PATTERN = "([^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$"


def _build_when_clauses(mapping: dict[str, str]) -> str:
    return " ".join(f"WHEN '{key}' THEN '{value}'" for key, value in mapping.items())


def _build_suffix_step_cte(
    name: str, source: str, suffix_map: dict[str, str], condition: str
) -> str:
    return f"""
{name} AS MATERIALIZED (
    SELECT token, r1, r2,
        if(suffix <> '' AND {condition}, base || CASE suffix {_build_when_clauses(suffix_map)} END, word) AS word
    FROM (
        SELECT *, regexp_extract(word, '({"|".join(suffix_map)})$') AS suffix,
            left(word, length(word) - length(suffix)) AS base
        FROM {source}))"""


_STEP_2_CONDITION = """length(base) >= r1 AND (suffix <> 'ogi' OR base LIKE '%l')
    AND (suffix <> 'li' OR regexp_matches(base, '[cdeghkmnrt]$'))"""
_STEP_3_CONDITION = "length(base) >= if(suffix = 'ative', r2, r1)"
_STEP_4_CONDITION = (
    "length(base) >= r2 AND (suffix <> 'ion' OR regexp_matches(base, '[st]$'))"
)
_REGION_PATTERN = f"{'|'.join(stemming.REGION_PREFIXES)}|.*?[aeiouy][^aeiouy]"

STEMS = rf"""
regions AS MATERIALIZED (
    SELECT token, regexp_replace(token, '(^|[aeiouy])y', '\1Y', 'g') AS word,
        length(regexp_extract(word, '^({_REGION_PATTERN}|.*)')) AS r1,
        r1 + length(regexp_extract(word[r1 + 1:], '^(.*?[aeiouy][^aeiouy]|.*)')) AS r2
    FROM (SELECT DISTINCT token FROM tokens)),
step_1a AS MATERIALIZED (
    SELECT token, r1, r2, CASE
        WHEN word LIKE '%sses' THEN word[:-3]
        WHEN regexp_matches(word, 'ie[ds]$') THEN if(length(word) > 4, word[:-3], word[:-2])
        WHEN regexp_matches(word, '[aeiouy].*[^us]s$') THEN word[:-2]
        ELSE word END AS word
    FROM regions),
step_1c AS MATERIALIZED (
    SELECT token, r1, r2, regexp_replace(CASE
        WHEN suffix LIKE 'eed%' THEN if(length(base) >= r1, base || 'ee', word)
        WHEN suffix = '' OR NOT regexp_matches(base, '[aeiouy]') THEN word
        WHEN right(base, 2) IN ('at', 'bl', 'iz') THEN base || 'e'
        WHEN right(base, 2) IN ({_format_sql_list(stemming.DOUBLES)}) THEN base[:-2]
        WHEN length(base) = r1 AND regexp_matches(base, '{_SHORT_SYLLABLE_PATTERN}') THEN base || 'e'
        ELSE base END, '(.[^aeiouy])[yY]$', '\1i') AS word
    FROM (
        SELECT *, regexp_extract(word, '(eed|ed|ing)(ly)?$') AS suffix,
            left(word, length(word) - length(suffix)) AS base
        FROM step_1a)),
{_build_suffix_step_cte("step_2", "step_1c", stemming.STEP_2, _STEP_2_CONDITION)},
{_build_suffix_step_cte("step_3", "step_2", stemming.STEP_3, _STEP_3_CONDITION)},
{_build_suffix_step_cte("step_4", "step_3", stemming.STEP_4, _STEP_4_CONDITION)},
stems AS MATERIALIZED (
    SELECT token, CASE token {_build_when_clauses(stemming.IRREGULAR_STEMS)} ELSE lower(CASE
        WHEN length(token) < 3 OR token IN ({_format_sql_list(stemming.INVARIANT_WORDS)}) THEN token
        WHEN singular IN ({_format_sql_list(stemming.INVARIANT_SINGULARS)}) THEN singular
        WHEN length(word) > r2 AND regexp_matches(word, '(e|ll)$') THEN word[:-2]
        WHEN length(word) > r1 AND word LIKE '%e' AND NOT regexp_matches(word[:-2], '{_SHORT_SYLLABLE_PATTERN}')
            THEN word[:-2]
        ELSE word END) END AS stem
    FROM step_4 JOIN (SELECT token, word AS singular FROM step_1a) USING (token))"""

_UINT32_MODULUS = 2**32


def _rotate_left(value: str, bits: int) -> str:
    return (
        f"(({value}) * {2**bits} % {_UINT32_MODULUS} + ({value}) // {2 ** (32 - bits)})"
    )


def _mix_hash_block(block: str) -> str:
    return f"({_rotate_left(f'{block} * {0xCC9E2D51} % {_UINT32_MODULUS}', 15)} * {0x1B873593} % {_UINT32_MODULUS})"


# MurmurHash3 x86-32 with seed 42; the hexadecimal numbers are its published constants.
_HASHES = f"""
hash_blocks AS MATERIALIZED (
    SELECT term, [
        list_sum([ascii(term[start + i])::HUGEINT << (8 * i) FOR i IN range(4)])
        FOR start IN range(1, length(term) + 2, 4)] AS blocks
    FROM (SELECT DISTINCT term FROM term_counts)),
hash_states AS MATERIALIZED (
    SELECT term, xor(xor(list_reduce([42::HUGEINT] || blocks[:length(term) // 4], lambda h, k:
        ({_rotate_left(f"xor(h, {_mix_hash_block('k')})", 13)} * 5 + {0xE6546B64}) % {_UINT32_MODULUS}),
        {_mix_hash_block("blocks[-1]")}), length(term)) AS h0
    FROM hash_blocks),
hashes AS MATERIALIZED (
    SELECT term, xor(h0, h0 >> 16) * {0x85EBCA6B} % {_UINT32_MODULUS} AS h1,
        xor(h1, h1 >> 13) * {0xC2B2AE35} % {_UINT32_MODULUS} AS h2,
        ((xor(h2, h2 >> 16) + {2**31}) % {_UINT32_MODULUS} - {2**31})::BIGINT AS hash
    FROM hash_states)"""

BOOK_TEXTS = "SELECT 'book', dataset, doc_id, 0, text FROM books"
STANDING_QUERY_TEXTS = """
    SELECT 'query', dataset, query_id, 0, q
    FROM plot_queries, (SELECT DISTINCT dataset FROM books)"""


def tokenize_sql(text: str, is_query: str = "false") -> str:
    """Return a SQL expression that cleans ``text`` and splits it into a list of tokens."""
    normalized = f"if({is_query}, regexp_replace({text}, '[{WHITESPACE_CHARS}]', ' ', 'g'), {text})"
    cleaned = rf"regexp_replace(lower({normalized}), '[^a-z\t-\r ]', '', 'g')"
    return f"regexp_extract_all({cleaned}, '[a-z]+')"


def build_analysis_ctes(
    *sources: str, stop: str = "true", stem: str = "true", num_features: str = "100000"
) -> str:
    """Build the text analysis CTEs, from ``texts`` through ``tokens`` to ``terms``.

    ``stop``, ``stem`` and ``num_features`` are SQL expressions that may reference ``dataset``.
    """
    return f"""
texts(kind, dataset, id, part, text) AS MATERIALIZED ({" UNION ALL ".join(sources)}),
tokens AS MATERIALIZED (
    SELECT * FROM (
        SELECT * EXCLUDE (text), unnest({tokenize_sql("text", "kind = 'query'")}) AS token FROM texts)
    WHERE NOT ({stop} AND token IN (SELECT word FROM stop_words))),
{STEMS},
term_counts AS MATERIALIZED (
    SELECT kind, dataset, id, part, if({stem}, stem, token) AS term, count(*) AS n
    FROM tokens JOIN stems USING (token) GROUP BY ALL),
{_HASHES},
terms AS MATERIALIZED (
    SELECT term_counts.*,
        ((hash % {num_features} + {num_features}) % {num_features})::INT AS feature
    FROM term_counts JOIN hashes USING (term))"""


WEIGHTS = """
sizes AS (SELECT dataset, count(*) AS num_docs FROM texts WHERE kind = 'book' GROUP BY ALL),
counts AS (SELECT kind, dataset, id, part, feature, sum(n)::BIGINT AS tf FROM terms GROUP BY ALL),
model AS (
    SELECT dataset, feature, count(*) AS doc_freq, num_docs,
        ln((num_docs + 1) / (count(*) + 1)) AS idf
    FROM counts JOIN sizes USING (dataset) WHERE kind = 'book' GROUP BY dataset, feature, num_docs),
weights AS MATERIALIZED (
    SELECT counts.*, idf IS NOT NULL AS seen, tf * coalesce(idf, ln(sizes.num_docs + 1)) AS weight
    FROM counts JOIN sizes USING (dataset) LEFT JOIN model USING (dataset, feature)),
vectors AS MATERIALIZED (
    SELECT kind, dataset, id, part, count(feature)::INT AS features,
        coalesce(sum(weight), 0) AS weight_sum, coalesce(sqrt(sum(weight * weight)), 0) AS norm
    FROM texts LEFT JOIN weights USING (kind, dataset, id, part) GROUP BY ALL)"""

RANKING = """
dots AS (
    SELECT q.id, q.part, dataset, b.id AS doc_id, sum(q.weight * b.weight) AS dot
    FROM weights q JOIN weights b USING (dataset, feature)
    WHERE q.kind <> 'book' AND b.kind = 'book' GROUP BY ALL),
pairs AS (
    SELECT q.id, q.part, dataset, b.id AS doc_id, q.norm * b.norm AS norms
    FROM vectors q JOIN vectors b USING (dataset)
    WHERE q.kind <> 'book' AND q.features > 0 AND b.kind = 'book'),
ranked AS (
    SELECT *, coalesce(dot / nullif(norms, 0), 0) AS cosine, cosine::FLOAT::DOUBLE AS score,
        round_even(score, 4) AS similarity,
        row_number() OVER (PARTITION BY id, part, dataset ORDER BY score DESC, doc_id)::INT AS rank
    FROM pairs LEFT JOIN dots USING (id, part, dataset, doc_id))"""

ANALYSED_BOOKS = f"{BOOKS},{build_analysis_ctes(BOOK_TEXTS)}"
INDEX = f"{build_analysis_ctes(BOOK_TEXTS)},{WEIGHTS}"

NORMALIZED_REQUESTS = f"""
normalized AS (
    SELECT DISTINCT request_id, received_at, {strip("coalesce(q, '')")} AS q,
        coalesce({strip("dataset")}, '500') AS dataset,
        if(regexp_full_match({strip("top")}, '[+-]?[0-9]+'),
            greatest(1, least(50, try_cast({strip("top")} AS DOUBLE))), 10)::INT AS top_n
    FROM search_requests)"""

REQUESTS = f"""{BOOKS},{NORMALIZED_REQUESTS},
requests AS MATERIALIZED (
    SELECT *, CASE
        WHEN q = '' THEN 'empty_query'
        WHEN dataset NOT IN (SELECT dataset FROM known_datasets) THEN 'unknown_dataset'
        WHEN list_has_all((SELECT list(word) FROM stop_words), {tokenize_sql("q", "true")}) THEN 'ok'
        WHEN dataset NOT IN (SELECT dataset FROM books) THEN 'dataset_not_built'
        ELSE 'ok' END AS status
    FROM normalized)"""

REQUEST_TEXTS = (
    "SELECT 'query', dataset, request_id, 0, q FROM requests WHERE status = 'ok'"
)

BOOKS_BEFORE_AND_AFTER_EDITS = f"""
{build_staging_cte("earlier", "raw_books")},{EDITED_RECORDS},{build_staging_cte("later", "edited_records")},
books AS (
    SELECT doc_id, 'before/' || dataset AS dataset, text FROM earlier
    UNION ALL SELECT doc_id, 'after/' || dataset, text FROM later)"""

# Split a dataset name such as 'before/500' into its variant and base dataset.
VARIANT = "split_part(dataset, '/', 1)"
BASE_DATASET = "dataset[strpos(dataset, '/') + 1:]"
