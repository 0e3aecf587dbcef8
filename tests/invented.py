"""Log lines, files and tables that are made up for the tests. No address, account or damage here is real."""

import bz2
import gzip
import random
from datetime import date, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from logtally.functions.log_fields import format_log_date
from logtally.sources.access_log import parse_log
from logtally.sources.tables import SCHEMAS, table_path
from tests.helpers import utc

SITE = "https://www.site.example"
START = utc(2020, 12, 19, 8)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(rows, schema):
    fields = [field.split() for field in schema.split(",")]
    columns = list(zip(*rows)) or [[]] * len(fields)
    return pa.table(
        {
            name: pa.array(values, _ARROW_TYPES[dtype])
            for (name, dtype), values in zip(fields, columns)
        }
    )


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples; ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_tables(data_dir, **tables):
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), table_path(data_dir, name)
        )
    return str(data_dir)


def line(
    client="10.0.0.1",
    at=0,
    path="/",
    status=200,
    size=10,
    method="GET",
    user="-",
    referrer="-",
    agent="Test/1",
):
    """Build a well-formed access log line. ``at`` is a timezone-aware datetime or seconds after ``START``."""
    event_time = START + timedelta(seconds=at) if isinstance(at, int) else at
    timestamp = f"{format_log_date(event_time)}:{event_time:%H:%M:%S %z}"
    return f'{client} - {user} [{timestamp}] "{method} {path} HTTP/1.1" {status} {size} "{referrer}" "{agent}"'


def make_log_rows(lines, first_id=1):
    return [
        (line_id, "web-01", START, text) for line_id, text in enumerate(lines, first_id)
    ]


def make_parsed_log(spark, lines):
    return parse_log(make_df(spark, make_log_rows(lines), "access_log"))


def corrupt_line(text, rng):
    """Apply one random corruption to a log line."""
    start, end = sorted(rng.randrange(len(text) + 1) for _ in range(2))
    noise = rng.choice([*' \t"[]\\?\x00\x85é😀-9', "  ", '""', "\N{LINE SEPARATOR}"])
    return rng.choice(
        [
            text[:start],
            text[start:],
            text[:start] + text,
            text[:start] + text[end:],
            text[:start] + noise + text[start:],
            text[:start] + noise + text[start + 1 :],
            text[:start] + noise,
            noise + text,
            text.replace(" ", noise, rng.randrange(1, 9)),
            text.lower(),
            noise,
            "",
        ]
    )


_PAGES = [
    "/",
    "/shop/",
    "/shop/a-1.html",
    "/cart/",
    "/checkout/",
    "/checkout/done.html",
    "/é.html",
    "/😀/",
    "/！/",
]
_OTHER_PATHS = [
    *(
        "/images/smilies/a.png",
        "/images/smilies",
        "/a//b/../c",
        "/a_b/x",
        "/a%b/",
        "?",
        "*",
        "http://other.test/",
    ),
    *(
        "/search/?q=a&q=b&&=x&flag",
        "/search/?",
        "/search/?q=a=b?c",
        "/shop/?page=2",
        "",
    ),
]
_CLIENTS = [
    *(
        "96.32.128.5",
        "198.51.100.5",
        "198.51.100.50",
        "9.0.0.1",
        "10.0.0.1",
        "10.64.3.9",
        "10.064.3.9",
    ),
    *(
        "10.67.255.255",
        "10.68.0.0",
        "255.255.255.255",
        "0.0.0.0",
        "256.1.1.1",
        "2001:db8::1",
        "host.example",
        "",
    ),
]
_GATEWAY = "203.0.113.7"
_REFERRERS = [
    "-",
    "",
    SITE,
    f"{SITE}.test/",
    "HTTP://a.test/",
    "http://A.test:80/x",
    "https://İ.test?x",
    "https://",
]
_VISIT_STARTS = [
    *(
        utc(1969, 12, 31, 23, 50),
        utc(2020, 12, 19, 23, 40),
        utc(2020, 12, 31, 23, 30),
        utc(2021, 1, 15),
    ),
    *(
        utc(2021, 2, 28, 23, 45),
        utc(2021, 3, 14, 5),
        utc(2021, 10, 31, 23),
        utc(2021, 11, 7, 4),
        utc(2022, 1, 16, 1),
    ),
]


def _make_edge_case_requests(rng):
    """Yield (event time, line) pairs: sessions with boundary-value gaps, floods, scans and brute-force logins."""
    for _ in range(160):
        client = rng.choice(
            [
                _GATEWAY,
                rng.choice(_CLIENTS),
                f"10.{rng.randrange(60, 70)}.0.{rng.randrange(4)}",
            ]
        )
        tz = timezone(timedelta(minutes=rng.choice([0, 60, -420, 330, 1080])))
        event_time = rng.choice(_VISIT_STARTS) + timedelta(
            days=rng.choice([0, 0, 0, 1, 6, 7, 28, 29, 30])
        )
        user = rng.choice(["-", "-", f"user{rng.randrange(25)}"])
        referrer = rng.choice(_REFERRERS)
        for step in range(rng.randrange(1, 16)):
            event_time += timedelta(
                seconds=rng.choice([0, 0, 1, 1, 30, 59, 60, 300, 1799, 1800, 1801])
            )
            path = rng.choice(
                [
                    _PAGES[step % 6],
                    _PAGES[step % 6],
                    rng.choice(_PAGES),
                    rng.choice(_OTHER_PATHS),
                ]
            )
            status = rng.choice([200] * 12 + [304, 404, 404, 500, 503, "0404", "5xx"])
            size = rng.choice(
                [
                    rng.randrange(9),
                    rng.randrange(10**6),
                    "-",
                    "+7",
                    -5,
                    3 * 10**9,
                    "n/a",
                    2**63,
                ]
            )
            method = rng.choice(["GET"] * 15 + ["POST", "HEAD", "get"])
            agent = rng.choice(["Test/1 (x)", "Test/2", "Tool probe", "/odd", "-", ""])
            yield event_time, line(
                client,
                event_time.astimezone(tz),
                path,
                status,
                size,
                method,
                user,
                referrer,
                agent,
            )
            referrer = rng.choice([SITE + path] * 4 + [rng.choice(_REFERRERS)])
    for i in range(12):
        client = f"192.0.2.{i}"
        event_time = rng.choice(_VISIT_STARTS)
        for resource in rng.sample(
            range(i // 4 * 9, i // 4 * 9 + 16), rng.randrange(9, 16)
        ):
            event_time += timedelta(seconds=rng.choice([1, 30, 60]))
            yield event_time, line(client, event_time, f"/admin/{resource}.php", 404)
        for status in rng.choices([401, 401, 401, 302], k=16):
            event_time += timedelta(seconds=rng.choice([0, 1, 100, 100, 200]))
            yield event_time, line(
                client, event_time, "/account/login?next=/", status, method="POST"
            )
    for i in range(600):
        yield START, line(
            _GATEWAY, START, rng.choice(_PAGES[:4]), 503 if i % 9 == 0 else 200
        )


def _make_edge_case_log(rng):
    requests = [
        (ts, corrupt_line(text, rng) if rng.random() < 0.15 else text)
        for ts, text in _make_edge_case_requests(rng)
    ]
    rows = []
    for line_id, (ts, text) in zip(
        rng.sample(range(-(10**6), 10**12), len(requests)), requests
    ):
        delay = timedelta(
            seconds=rng.choice([0, 2.5, 2.5, 3600, 3600.000001, -90, 86400 * 40])
        )
        rows.append(
            (
                line_id,
                rng.choice(["web-01", "web-01", "web-02", "", None]),
                ts + delay,
                text,
            )
        )
    rows += [
        (-(10**7) - n, "brief", START + timedelta(seconds=s), "   ")
        for n, s in enumerate([0, 20, 40, 50, 70])
    ]
    rows += rng.choices(rows, k=100) + [rows[5]] * 200
    rng.shuffle(rows)
    return rows


def _make_edge_case_files(rng, lines):
    bodies = [
        b"",
        b"\n",
        b"\xef\xbb\xbf",
        b"\xef\xbb\xbf\xef\xbb\xbfa\r\r\nb\xff\xe2\x82\n\n",
        b"\xef\xbb",
    ]
    for _ in range(12):
        sampled_lines = rng.sample(lines, rng.randrange(1, 60))
        bodies += [
            (eol.join(sampled_lines) + rng.choice(["", eol])).encode()
            for eol in ("\n", "\r\n", "\r")
        ]
    files = [
        ("zero.log.gz", b""),
        ("zero.log.bz2", b""),
        ("odd:[name]*.zst", b"plain\n"),
        ("_a=b.log", b"hidden"),
    ]
    for body in bodies:
        extension, compress = rng.choice(
            [("", bytes), (".gz", gzip.compress), (".bz2", bz2.compress)]
        )
        mid = len(body) // 2
        files.append(
            (
                f"{rng.choice('aabcde_.')}.log{extension}",
                compress(body[:mid]) + compress(body[mid:]),
            )
        )
    files += [
        (".cut.log.gz", gzip.compress(bodies[-1])[:-3]),
        ("_cut.log.bz2", bz2.compress(bodies[-1])[:-3]),
    ]
    ids = rng.sample(range(1000), len(files))
    return [
        (i, name, START + timedelta(days=20 * rng.randrange(5)), body)
        for i, (name, body) in zip(ids, files)
    ]


def _make_edge_case_texts(rng):
    fragments = ["ba", "nana", "été", "😀", "！", '"', "\\", "\t", " ", "\r\n", "\n"]
    fragments += [
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{LINE SEPARATOR}",
        "\N{NO-BREAK SPACE}",
        "\N{BYTE ORDER MARK}",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(300)]
    passage = "".join(rng.choices("abcdefgh ", k=300))
    return (
        texts
        + [None, "", "x", "-" * 70, "-" * 90] * 5
        + [f"{n}{passage[n:]}{n}" for n in range(8)]
    )


def make_edge_case_tables(seed=1):
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    log_rows = _make_edge_case_log(rng)
    texts = _make_edge_case_texts(rng)
    dates = [
        None,
        None,
        date(1969, 12, 31),
        date(2020, 12, 19),
        date(2021, 1, 15),
        date(2022, 1, 16),
    ]
    return {
        "access_log": log_rows,
        "log_files": _make_edge_case_files(rng, [row[3] for row in log_rows]),
        "text_lines": [
            (n, rng.choice(["a", "B", "", None]), rng.choice(dates[2:]), t)
            for n, t in enumerate(texts)
        ]
        + [(-1, "apart", dates[2], "ΩΨΧΦ"), (-2, "short", dates[2], "ab")],
        "documents": [
            (n, text, rng.choice(["en", "", None])) for n, text in enumerate(texts)
        ],
        "watched_clients": [
            (
                n,
                rng.choice([*_CLIENTS, None, "10.0.0.1 ", "never", *[_GATEWAY] * 9]),
                *rng.choices(dates, k=2),
            )
            for n in range(120)
        ],
        "client_labels": [
            (client, rng.choice([True, False, None]), rng.random() < 0.2)
            for client in [*_CLIENTS, "never"] * 2
        ],
        "request_labels": [
            (row[0], rng.choice([True, False, None]), rng.random() < 0.2)
            for row in log_rows[:80] * 2
        ],
        "site_sections": [
            *(
                ("/shop/", "shop"),
                ("/shop/", "Shop"),
                ("/shop/a", "goods"),
                ("/a_b", "x"),
                ("/a%", "y"),
                ("/😀", "z"),
            ),
            *(
                ("/search/?q=", "search"),
                ("/c", "c"),
                ("/cart/", None),
                (None, "draft"),
                ("*", ""),
                ("/c", "c"),
            ),
        ],
        "address_blocks": [
            *(
                ("10.64.0.0/14", "wide"),
                ("10.64.3.77/24", "narrow"),
                ("10.64.3.0/24", "Narrow"),
                ("0.0.0.0/0", "all"),
            ),
            *(
                ("203.0.113.7/32", "gate"),
                ("128.0.0.0/1", "half"),
                ("10.0.0.0/08", "x"),
                ("9.0.0.0/33", "x"),
            ),
            *(
                ("10.00.0.0/8", "x"),
                ("10.0.0.0/8", None),
                (None, "x"),
                ("2001:db8::/32", "x"),
                ("9.0.0.0/8/8", "x"),
            ),
        ],
    }
