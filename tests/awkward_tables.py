"""Small input tables consisting mostly of edge cases.

All rows are synthetic, and much of the text is intentionally malformed.
"""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plotseek.sources.tables import SCHEMAS

# Feature indices of selected terms, with 100,000 features.
SEA, SHIP, WHALE, MAP = 19617, 16622, 66945, 92474

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
DOTTED_I = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"


def at(minutes: float) -> datetime:
    """Return a UTC timestamp offset by ``minutes`` from a fixed midnight."""
    return datetime(2026, 3, 2, tzinfo=UTC) + timedelta(minutes=minutes)


def book(
    doc_id, dataset, title, text, source_id=None, author=None, shelf=None
) -> tuple:
    """Build a raw_books row."""
    return (
        doc_id,
        dataset,
        title,
        author,
        f"link-{doc_id}" * (doc_id % 2),
        source_id,
        shelf,
        text,
    )


def make_edit(edit_id, doc_id, minutes, dataset, text=None, deleted=False) -> tuple:
    """Build a book_edits row."""
    title = None if deleted else f"Edit {edit_id}"
    return (
        edit_id,
        doc_id,
        at(minutes),
        deleted,
        dataset,
        title,
        "n/a",
        None,
        "7.0",
        None,
        text,
    )


def _make_hit(rank, title, similarity) -> dict:
    return {
        "rank": rank,
        "title": title,
        "author": "",
        "link": "",
        "similarity": similarity,
    }


_RAW_BOOKS = [
    book(
        -5,
        "500",
        " Whales\xa0",
        "The whale, the whale and the sea.",
        " 12 ",
        "Ann",
        "Sea",
    ),
    book(2, "500", "Whales", "A ship on the sea", "12.75", "NA", "Sea"),
    book(
        3,
        "500",
        "Maps",
        "Island ship: a map of the sea\xa0whale sea",
        "+0012",
        "Bo",
        "Land",
    ),
    book(4, "500", " ", "The sea", "12-b"),
    book(
        6,
        "500",
        "\x1f",
        f"\N{KELVIN SIGN}INGS {DOTTED_I}SLANDS sea\x1cships sea",
        "-0.5",
    ),
    book(7, "500", "NA", "dropped for its title", "9223372036854775808"),
    book(8, "500", None, None, "12\n"),
    book(
        9,
        "500",
        "NA ",
        "sea\x0bhoping, well-known caf\xe9 1851 don't",
        "-9223372036854775808",
    ),
    *(
        book(doc_id, "1000", "Copy", "ships and maps", "1", "Various")
        for doc_id in range(20, 34)
    ),
    book(34, "1000", "No words", "123 !!!", "12.0", shelf="Land"),
    book(35, "1000", "Blank", " \N{IDEOGRAPHIC SPACE}\n", "1e3"),
    book(36, "1000", "Long", " ".join(["whale", "sea", "skies"] * 401 + ["map"]), ".5"),
    book(40, "2000", "Alone", "whale ship", "1"),
    book(41, "100", "Only stop words", "the and of"),
    book(42, "250", "Incomplete", "None"),
    book(43, "a/b c", "Odd dataset", "whale", "99"),
    book(44, "a/b c", "Odd dataset", "ship"),
    book(45, "", "Unnamed dataset", "whale map"),
    book(46, "", "Unnamed dataset", "sea map"),
]

_BOOK_EDITS = [
    make_edit(2, 20, 5, "1000", "newer whale"),
    make_edit(3, 20, 1, "1000", "older whale, arriving late"),
    make_edit(2, 20, 5, "1000", "newer whale"),
    make_edit(5, 21, 3, "1000", deleted=True),
    make_edit(4, 21, 3, "1000", "same second, lower number"),
    make_edit(6, 40, 1, "8000", "a whale moves and leaves its dataset empty"),
    make_edit(7, 22, 1, "1000", "NULL"),
    make_edit(8, 777, 1, "3000", deleted=True),
    make_edit(9, 42, 1, "250", "a repaired ship"),
    make_edit(10, 778, 1, "1000", "42"),
]

_CSV_TEXTS = [
    'Title,Author,Link,ID,Bookshelf,Text\nA,,,1,,"x ""q"", y\nz"\nNA,b,,2,,t\n" ",b,,4.0,," "\n',
    f'{BYTE_ORDER_MARK}\r\n"Text",Extra,Title\r\n\r\n"sea\r\n\r\nwhale\\",1,B\r\nship\r\n"",,\r\n',
    'Title,Text\nC,whale\nC,whale\n"""",map',
    "Title,Text",
    "title,Text\nD,whale",
    'Title,Text\nE,"cut off',
    '"',
    f"{BYTE_ORDER_MARK}\n\r\n",
    "",
    None,
]

_REQUESTS = [
    ("whale", None, None),
    ("whale", None, "0"),
    (" WHALE\xa0captain ", " 500\t", " +3 "),
    ("ships", "1000", "9" * 400),
    ("ships", "1000", "-" + "9" * 400),
    ("sea", "500", "2.0"),
    ("captain", "1000", "x"),
    ("whalz hale shipp xisland seas", "500", "1"),
    ("whale", "100", ""),
    ("whale", "2000", None),
    ("whale", "8000", None),
    ("the of", "8000", None),
    ('"the" \\ of', "500", None),
    ("whale", "", None),
    ("whale", "a/b c", None),
    ("\x1c\N{LINE SEPARATOR}", "nowhere", None),
    (None, None, None),
]

_DUMP_VECTORS = [
    ("500", [WHALE], [-2.0]),
    ("500", [SEA, WHALE], [2.0, 4.0]),
    ("500", [WHALE, WHALE, None, 100_000, -1], [2.0, 2.0, 2.0, 2.0, 2.0]),
    ("500", [SHIP, SEA, WHALE], [nan, inf, 2.0000005]),
    ("500", [WHALE], [3.0, None, 4.0]),
    ("500", [SEA, MAP], [0.0]),
    ("500", None, [1.0]),
    ("500", [WHALE], None),
    ("500", [], []),
    ("1000", [SHIP], [0.0]),
    ("1000", [SHIP], [0.5]),
    ("2000", [1, WHALE], [0.0, 1.0]),
    ("100", [WHALE], [1.0]),
]

_TIMINGS = [
    (2, 1, at(0), "500", "a", 0, 0.4),
    (1, 1, at(0), "500", "a", 3, 3.0),
    (3, 1, at(15), "500", "a", 1, nan),
    (2, 1, at(0), "500", "a", 0, 0.4),
    (4, 1, at(1), "1000", "a", 0, None),
    (5, 1, at(2), "1000", "a", 1, 0.4),
    (6, 1, at(3), "1000", "b", 1, 0.7),
    (7, 1, at(4), "1000", "b", 2, inf),
    (8, 2, at(-0.01), "500", "b", 0, 0.1),
    (9, 2, at(70), "1000", "b", 0, 0.1),
    (10, 3, at(80), "500", "b", 0, 0.1),
    (11, 4, at(90), "500", "b", 0, -inf),
]

_RESULTS = [
    [_make_hit(7, "a", 1.5), _make_hit(None, " A\xa0", nan), _make_hit(100, "A", -0.2)],
    [_make_hit(rank, "B" if rank < 11 else "A", 0.25) for rank in range(1, 12)],
    [None, _make_hit(-1, "", None)],
    [_make_hit(1, "A", inf)],
    [],
    None,
]

EDGE_CASE_TABLES = {
    "raw_books": _RAW_BOOKS,
    "book_edits": _BOOK_EDITS,
    "corpus_files": [(i, "500", at(i), text) for i, text in enumerate(_CSV_TEXTS)],
    "search_requests": [
        (i, at(30 * i), *request) for i, request in enumerate(_REQUESTS)
    ]
    * 2,
    "dump_vectors": [
        (i, dataset, f"Stored {i}", None, None, None, None, indices, values)
        for i, (dataset, indices, values) in enumerate(_DUMP_VECTORS)
    ],
    "dump_models": [
        ("500", at(0), [None if feature == SEA else 2.0 for feature in range(100_000)]),
        ("1000", at(0), [0.0] * 100_000),
        ("2000", at(0), [nan, 1.0]),
        ("8000", at(0), [1.0] * 100_000),
    ],
    "timing_log": _TIMINGS,
    "health_checks": [
        (1, "500", at(0), 500, False, True),
        (1, "1000", at(0), 1000, True, True),
        (2, "500", at(0), 0, False, False),
        (2, "1000", at(0), None, True, True),
        (4, "500", at(0), 9, False, True),
    ],
    "probe_log": [
        *(
            (i, 1, at(i - 1), "500", " A", 50, results)
            for i, results in enumerate(_RESULTS)
        ),
        *[(9, 2, at(0), "500", " ", 50, _RESULTS[2])] * 2,
    ],
    "judged_plots": [
        (plot_id, *plot)
        for plot_id, plot in enumerate(
            [
                (2, "Ships"),
                (2, "Ships"),
                (4, "whale"),
                (3, None),
                (3, "the"),
                (7, "x"),
                (999, "x"),
            ]
        )
    ],
    "known_datasets": [
        (name, name in ("500", "8000"))
        for name in "500 1000 x 2000 100 0100 250 8000".split()
    ],
    "plot_queries": list(
        enumerate(["whale ship map", "sea", "the of", "captain", "sea", "Ships"])
    ),
    "stop_words": [(word,) for word in "a and don't of on the".split()],
    "documents": list(enumerate(["whale sea", "whale sea", "", None, "ship"])),
    "benchmark": list(enumerate(["whale", "the", "captain", None])),
}


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables to ``folder``. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        struct = StructType.fromDDL(schema)
        records = [
            dict(zip(struct.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(struct))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
