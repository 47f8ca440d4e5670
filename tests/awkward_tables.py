"""Edge-case rows for every table. All of the data, including the corrupt records, is synthetic."""

import json
from math import inf, nan
from pathlib import Path

from pagequarry import schemas
from tests.support import timestamp_at, numbered_words, padded_vector, write_rows

MAX_INT32 = 2**31 - 1
LEAST_ID, GREATEST_ID = -(2**63), 2**63 - 1

STORED_FILES = [
    (
        "/data/a.pdf",
        timestamp_at(hours=0),
        f"{numbered_words(350)}\f \n\fthird page".encode(),
    ),
    (
        "/data/b c%20+é.pdf",
        timestamp_at(hours=24),
        "wide\u3000gap\x1funit\u200bjoined \ufffd 😀\f".encode(),
    ),
    ("/data/twin.pdf", timestamp_at(hours=48), b"same bytes"),
    ("/data/Twin.pdf", timestamp_at(hours=48, microseconds=1), b"same bytes"),
    ("/data/half.pdf", timestamp_at(), b"kept page\f\fbad \xff\flost page"),
    ("/data/cut.pdf", timestamp_at(), b"ends in half a letter \xc3"),
    ("/data/blank.pdf", timestamp_at(), b" \f\t"),
    ("/data/empty.pdf", timestamp_at(), b""),
    ("/data/UPPER.PDF", timestamp_at(), b"text"),
    ("/data/_draft.pdf", timestamp_at(), b"text"),
    ("/data/.pdf", timestamp_at(), b"text"),
    ("/data/sub/gone.pdf", timestamp_at(), b"text"),
    ("loose.pdf", timestamp_at(), b"text"),
]
DROP_FILES = [
    ("/drop/a.pdf", timestamp_at(days=-9), b"older but it wins"),
    ("/drop/twin.pdf", timestamp_at(), b"same bytes"),
    ("/drop/_new.txt", timestamp_at(), b""),
    ("/drop/new.pdf", timestamp_at(), b"rare zebra"),
    ("/drop/.hidden.pdf", timestamp_at(), b"text"),
    ("/drop/sub/half.pdf", timestamp_at(), b"text"),
    ("/dropped/other.pdf", timestamp_at(), b"text"),
]
UPLOADS = [
    (
        9,
        timestamp_at(hours=1),
        "a.pdf",
        f"{numbered_words(349)}\f \n\fthird page".encode(),
    ),
    (3, timestamp_at(hours=5), "a.pdf", b"older edition with a later clock"),
    (-4, timestamp_at(), "twin.pdf", b"same bytes"),
    (-4, timestamp_at(), "twin.pdf", b"same bytes"),
    (5, timestamp_at(), "half.pdf", b"whole again"),
    (6, timestamp_at(), "half.pdf", b""),
    (7, timestamp_at(), "half.pdf", b""),
    (10, timestamp_at(), None, b"no name"),
    (11, timestamp_at(), "", b"empty name"),
    (12, timestamp_at(), "sub/gone.pdf", b"nested"),
    (13, timestamp_at(), " ", b"a blank name is a name"),
    (GREATEST_ID, timestamp_at(), "fresh.pdf", b"first\f\xed\xa0\x80"),
]
DOC_PAGES = [
    *(
        ("sizes.pdf", 2 * n + 1, numbered_words(count))
        for n, count in enumerate([1, 150, 151, 200, 201, 301])
    ),
    ("sizes.pdf", 1, numbered_words(1)),
    ("nothing.pdf", 2, None),
    ("nothing.pdf", 3, ""),
    ("nothing.pdf", 4, "\x1c\x85\xa0\u2028"),
    ("long.pdf", 0, "😀" * 4000),
    ("long.pdf", -1, "x" * 4001),
    ("Long.pdf", MAX_INT32, "\n padded\u200b \r\n"),
]
INDEX_METADATA = [
    ("m01", 10, "a.pdf", 1, 0, numbered_words(200)),
    ("m02", -7, "a.pdf", 1, 1, numbered_words(200, 150)),
    ("m03", 30, "a.pdf", 1, 2, numbered_words(50, 300)),
    ("m04", 31, "a.pdf", 1, 2, "another edition in the same place"),
    ("m05", 40, "twin.pdf", 1, 0, "Rare ZEBRA-42, rare\nsecond line"),
    ("m06", 39, "twin.pdf", 1, 0, "Rare ZEBRA-42, rare\nsecond line"),
    ("m07", 41, "Twin.pdf", 1, 0, "shared text"),
    ("m08", LEAST_ID, "gone.pdf", 1, 1, "shared text"),
    (
        "m09",
        GREATEST_ID,
        "b c%20+é.pdf",
        1,
        0,
        'cafe\u0301 "quoted" back\\slash \u2028 \x00 😀',
    ),
    ("m10", 60, "empty.pdf", 1, MAX_INT32, ""),
    ("m11", 61, "half.pdf", 1, 0, numbered_words(151, stem="v")),
    ("m12", 62, "\uffff.pdf", 1, 0, "the okapi"),
    ("m13", 63, "😀.pdf", 1, 0, "the okapi okapi"),
    *((f"n{n}", 100 + n, "long.pdf", 2, n, f"the filler{n}") for n in range(12)),
]
INDEX_VECTORS = [
    (10, padded_vector()),
    *[(-7, padded_vector(0.5))] * 3,
    (20, padded_vector(0.5, 0.5)),
    (30, padded_vector(1, 0)),
    (31, padded_vector(0, 1)),
    (40, padded_vector(0, 1)),
    (41, padded_vector(-0.0, 0.5)),
    (LEAST_ID, padded_vector(nan)),
    (GREATEST_ID, padded_vector(3, 4)),
    *[(60, [1.0, 2.0])] * 2,
    (61, [None, *padded_vector()[1:]]),
    (62, padded_vector(2, 2)),
    (63, padded_vector(2, 2)),
    (70, padded_vector(50)),
    (71, padded_vector(-inf)),
    *((100 + n, padded_vector(0, 0, n / 8)) for n in range(12)),
]
EMBEDDED_CHUNKS = [
    *[("e1", -100, "new.pdf", 1, 0, "delivered twice", padded_vector(0.25))] * 2,
    ("\uffff", 5, "new.pdf", 2, 0, "wins by code point", padded_vector(0.25)),
    ("😀", 5, "loser.pdf", 2, 1, "loses by code point", padded_vector(0.25)),
    ("a0", 5, "new.pdf", 2, 2, "the smallest id, but no vector", []),
    ("e2", 10, "moved.pdf", 1, 0, "id known to both tables", padded_vector(9)),
    ("e3", 20, "new.pdf", 3, 0, "id known to the vectors", padded_vector(0, 0.125)),
    ("e4", 39, "twin.pdf", 1, 0, "id known to the metadata", padded_vector(7)),
    ("e5", 6, "a.pdf", 1, 0, "shared text", None),
    *[("e6", 7, "a.pdf", 1, 1, "Shared text", padded_vector(inf))] * 2,
    ("e7", 8, "a.pdf", 1, 2, "the okapi", [None, *padded_vector()[1:]]),
    ("e8", 9, "a.pdf", 1, 3, "", [0.5] * 256),
]
QUESTIONS = [
    (1, timestamp_at(hours=48), "rare zebra?", None, padded_vector()),
    (2, timestamp_at(hours=48, microseconds=1), "", MAX_INT32, padded_vector(-0.0)),
    (-3, timestamp_at(days=-400), "The OKAPI cafe\u0301", 1, padded_vector(50)),
    (5, timestamp_at(hours=30), "- w1\n\nContext:\n- w2", 2, padded_vector(0.5)),
    (6, timestamp_at(hours=30), " \t", 30, padded_vector(1)),
    (7, timestamp_at(), "no depth", 0, padded_vector(1.5)),
    (8, timestamp_at(), "far end of the chain", 4, padded_vector(2)),
    (9, timestamp_at(), None, 3, padded_vector()),
    (10, timestamp_at(), "shared text", 3, None),
    (11, timestamp_at(), "not a number", 3, padded_vector(nan)),
    (12, timestamp_at(), "too short", 3, [1.0]),
]
RELEVANCE_LABELS = [
    *[
        (1, 10, 0),
        (1, 10, 2),
        (1, 10, None),
        (1, 62, 1),
        (1, 20, 2),
        (1, 101, 1),
        (1, 30, 0),
    ],
    *((2, 100 + n, 1 + n % 3) for n in range(8)),
    *[
        (5, -7, 1),
        (5, 62, 0),
        (5, 63, 0),
        (6, 10, 0),
        (6, 63, None),
        (-3, 10, 2),
        (7, 10, 2),
        (99, 10, 2),
    ],
]

_REQUEST_BODIES = [
    ("/search", '{"query": "Rare  ZEBRA"}'),
    ("/answer", '{"top_k": "02", "query": "rare\\u0020zebra", "more": {"query": 1}}'),
    ("/answer", '{"query": "", "top_k": 2147483647}'),
    ("/search", ' {"query": " ", "top_k": 4.0}\n'),
    ("/answer", json.dumps({"query": numbered_words(401)})),
    ("/search", '{"query": "Rare  ZEBRA", "top_k": 5}'),
    ("/answer", '{"query": "never logged"}'),
    ("/embed", '{"texts": ["b", "", "b", " a\\tb "], "top_k": 0}'),
    ("/embed", '{"texts": []}'),
    ("/embed", '{"texts": ["a", null]}'),
    ("/generate", '{"query": "q", "retrieved_contexts": []}'),
    ("/generate", '{"query": "q", "retrieved_contexts": ["\\nlate", ""]}'),
    (
        "/generate",
        json.dumps(
            {
                "query": "q",
                "retrieved_contexts": ["- \r" + numbered_words(300), "b", "b"],
            }
        ),
    ),
    ("/generate", '{"query": "q", "texts": ["a"]}'),
    ("/search", '{"query": "q", "top_k": null}'),
    ("/answer", '{"query": "q"} trailing'),
    ("/answer", None),
    ("/Search", '{"query": "q"}'),
]
API_REQUESTS = [
    (n, timestamp_at(hours=7 * n), n % 3 or None, *request)
    for n, request in enumerate(_REQUEST_BODIES)
]
API_REQUESTS += API_REQUESTS[:2]
HIT_LOG = [
    *[(0, 1, -7, 0.25, timestamp_at(microseconds=-1))] * 2,
    (0, 2, -7, 0.25, timestamp_at(seconds=60)),
    (0, 4, 20, 0.1, timestamp_at(seconds=60, microseconds=1)),
    (0, 5, None, None, timestamp_at(days=3)),
    (1, 3, 10, 1.1, timestamp_at(hours=7)),
    (1, 1, GREATEST_ID, nan, timestamp_at(hours=7)),
    (1, 2, -7, None, timestamp_at(hours=7)),
    (1, 7, 60, inf, timestamp_at(hours=7)),
    (2, 1, None, 0.0, timestamp_at(hours=14, seconds=1)),
    (3, 1, 20, 0.5, timestamp_at(hours=22)),
    (3, 2, 20, 0.5, timestamp_at(hours=22)),
    (3, 3, 31, nan, timestamp_at(hours=22)),
    (4, 1, 62, 1.2, timestamp_at(hours=28)),
    (500, 1, -1, 0.3, timestamp_at()),
    (500, 2, 100, -inf, timestamp_at()),
]
DOCUMENTS = [
    (1, numbered_words(420)),
    (2, None),
    (3, " "),
    (4, "the quick\nbrown fox"),
    (-5, "the quick brown fox"),
]
BENCHMARK = list(
    enumerate(
        [
            "quick  brown",
            numbered_words(30, 90),
            "uick brown",
            "Quick brown",
            "quick brown",
        ],
        1,
    )
)

TABLES = {
    schemas.STORED_FILES.name: (schemas.STORED_FILES, STORED_FILES),
    schemas.DROP_FILES.name: (schemas.DROP_FILES, DROP_FILES),
    schemas.UPLOADS.name: (schemas.UPLOADS, UPLOADS),
    schemas.DOC_PAGES.name: (schemas.DOC_PAGES, DOC_PAGES),
    schemas.INDEX_METADATA.name: (schemas.INDEX_METADATA, INDEX_METADATA),
    schemas.INDEX_VECTORS.name: (schemas.INDEX_VECTORS, INDEX_VECTORS),
    schemas.EMBEDDED_CHUNKS.name: (schemas.EMBEDDED_CHUNKS, EMBEDDED_CHUNKS),
    schemas.QUESTIONS.name: (schemas.QUESTIONS, QUESTIONS),
    schemas.RELEVANCE_LABELS.name: (schemas.RELEVANCE_LABELS, RELEVANCE_LABELS),
    schemas.API_REQUESTS.name: (schemas.API_REQUESTS, API_REQUESTS),
    schemas.HIT_LOG.name: (schemas.HIT_LOG, HIT_LOG),
    schemas.DOCUMENTS.name: (schemas.DOCUMENTS, DOCUMENTS),
    schemas.BENCHMARK.name: (schemas.BENCHMARK, BENCHMARK),
}


def write_edge_case_tables(directory: Path, **overrides: list[tuple]) -> str:
    """Write every table as Parquet, replacing the default rows of any table named in ``overrides``."""
    for name, (table, rows) in TABLES.items():
        write_rows(directory / f"{name}.parquet", table, overrides.get(name, rows))
    return str(directory)
