"""Small input tables covering edge cases. All data, including the corrupt text, is synthetic."""

import math
import random
from datetime import datetime, timedelta

_random = random.Random(7)
_START = datetime(2025, 1, 1)

RATINGS = [
    "4.5",
    " 4.25 ",
    "5",
    "1",
    "3.3",
    "4f",
    "2D",
    ".5",
    "0",
    "-0",
    "-1",
    "9.95",
    "\t4.35\n",
    "2.",
    "3e0",
]
BAD_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "nan",
    "inf",
    "-Infinity",
    "4,5",
    "1.2k",
    "(12)",
    "\uff14",
    "4.5\u00a0",
    "1_000",
]
COUNTS = [
    "0",
    "0",
    "-0.0",
    "1",
    "+12",
    "12.0",
    "1.2e+03",
    "7",
    "40",
    "300",
    "-1",
    "15000",
    "2",
    "3",
    "0.5",
]
NAMES = [
    None,
    "",
    " ",
    "Acme Apps",
    "Acme  Acme",
    "acme Apps ",
    "Apps Acme Ltd",
    "a\tb",
    "Café",
    "Cafe\u0301",
]
# The emoji sorts after the fullwidth letter by code point, but before it in UTF-16.
NAMES += ["\U0001f680 \uff21 Apps"]
HINTS = [
    None,
    "",
    "Free",
    "Free plan",
    "Free  plan",
    "free trial",
    "Free plan Free plan",
    "it's 100%",
]
CATEGORIES = [None, "", "Tax", "Tax", "Tax", "tax", "Gift: cards"]
TEXTS = [
    None,
    "",
    " ",
    'say "hi", then\\ go',
    "a b\r\nc d",
    "a b c\nd",
    "#a b c ",
    "\\",
    '"',
    "x\ry",
    "\ufeffa b",
]


def _make_listing():
    def sample_numeric_string(valid_values):
        return _random.choice(BAD_NUMBERS if _random.random() < 0.2 else valid_values)

    return {
        "developer_id": _random.choice(
            [None, 1, 1, 1, 2, 3, 2**62 + 1, _random.randrange(10, 60)]
        ),
        "developer": _random.choice(NAMES),
        "category": _random.choice(CATEGORIES),
        "rating": sample_numeric_string(RATINGS),
        "reviews_count": sample_numeric_string(COUNTS),
        "pricing_hint": _random.choice(HINTS),
    }


def _add_duplicates(rows):
    return rows + _random.sample(rows, len(rows) // 8)


def _make_listings():
    rows = [
        {
            **_make_listing(),
            "app_id": index % 130 - 20,
            "title": _random.choice(TEXTS),
            "description": _random.choice(TEXTS),
            "crawled_at": _START
            + timedelta(days=10 * (index // 130), microseconds=index % 2),
        }
        for index in range(170)
    ]
    missing_metrics = {
        "app_id": 900,
        "category": "nothing usable",
        "developer_id": 900,
        "crawled_at": _START,
    }
    single_point = {
        **missing_metrics,
        "app_id": 901,
        "category": "one point",
        "rating": "0.1",
        "reviews_count": "0.1",
    }
    outlier = {
        **missing_metrics,
        "app_id": 902,
        "category": "Tax",
        "rating": "60",
        "reviews_count": "1",
        "developer_id": 2,
    }
    return [
        *_add_duplicates(rows),
        missing_metrics,
        single_point,
        single_point,
        single_point,
        outlier,
    ]


def _make_updates():
    # Timestamps cover ties with the catalog, a month boundary, a skipped month and a local daylight saving gap.
    timestamps = [
        None,
        datetime(2024, 12, 30),
        _START,
        _START + timedelta(days=10),
        datetime(2025, 3, 9, 2, 30),
    ]
    timestamps += [datetime(2025, 3, 31, 23, 59, 59, 999999), datetime(2025, 4, 1)]
    delays = [
        timedelta(minutes=1),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(days=20),
    ]
    rows = []
    for update_id in range(-5, 200):
        crawled_at = _random.choice(timestamps)
        rows.append(
            {
                **_make_listing(),
                "update_id": update_id,
                "app_id": _random.choice(
                    [5, _random.randrange(-20, 150), _random.randrange(-20, 150)]
                ),
                "is_removed": _random.choice([False, False, False, None, True]),
                "crawled_at": crawled_at,
                "received_at": (crawled_at or _START) + _random.choice(delays),
            }
        )
    earliest_crawled_at = datetime(2024, 10, 5)
    tombstone = {
        **rows[0],
        "update_id": 999,
        "app_id": 5,
        "is_removed": True,
        "crawled_at": earliest_crawled_at,
    }
    return [*_add_duplicates(rows), tombstone]


def _make_timings():
    core_schedules = [
        (1, 2, 4, 8),
        (8, 4, 2),
        (2, 4),
        (1, 2, 1),
        (0, 1, 2),
        (1,),
        (1, 2),
        (1, 2),
    ]
    rows = []
    for run_id, core_counts in enumerate(core_schedules * 2):
        for step_no, cores in enumerate(core_counts, start=1):
            elapsed_overrides = {
                (6, 1): [None, math.nan],
                (7, 2): [0.0],
                (14, 1): [0.0],
            }.get((run_id, step_no))
            for repeat_no in range(1, _random.randrange(2, 7)):
                elapsed_choices = [_random.uniform(1, 9) / (cores or 1)] * 6 + [
                    None,
                    math.inf,
                    math.nan,
                    0.0,
                    1.25,
                ]
                rows.append(
                    {
                        "timing_id": len(rows),
                        "run_id": run_id,
                        "workload": (
                            "zeros"
                            if run_id == 7
                            else _random.choice(["linear_regression", "kmeans"])
                        ),
                        "step_no": step_no,
                        "cores": cores,
                        "repeat_no": repeat_no,
                        "elapsed_s": _random.choice(
                            elapsed_overrides or elapsed_choices
                        ),
                        "finished_at": _START
                        + timedelta(days=_random.choice([0, 4, 5, 30])),
                    }
                )
    return _add_duplicates(rows)


DELIMITED_LINES = [
    "id,title,developer,category,rating,reviews_count,pricing_hint",
    "1,Plain,Acme Apps,Tax,4.5,10,Free",
    '+2,"One, two","Say ""hi""",, 4.5 ,1e3,""',
    '-3,"""",Acme,Tax,inf,0,"a\tb"',
    ",,,,,,",
    "4,short",
    "5,long,Acme,Tax,4,4,Free,surplus,more",
    " 6,padded id,Acme,Tax,4,4,Free",
    "9223372036854775807,largest id,Acme,Tax,4,4,Free",
    "9223372036854775808,id too large,Acme,Tax,4,4,Free",
    "7.0,id with a point,Acme,Tax,4,4,back\\slash",
    '"8",#quoted id,\u00a0,Tax,4,NaN, ',
    "id,title,developer,category,rating,reviews_count,pricing_hint",
    "fetch timed out",
    "\t",
    "",
    "   ",
]
JSON_LINES = [
    '{"id":1,"developer":"Caf\\u00e9 \\ud83d\\ude80","rating":4.5,"reviews_count":10,"pricing_hint":""}',
    ' {"id":2,"developer":"","rating":" 4 ","reviews_count":1e3,"support":{"site":"a","languages":[],"chat":true}} ',
    '{"rating":4.0,"reviews_count":"1,2","plans":[{"label":"a","price":null},{"price":9.99},{"price":100}]}',
    '{"id":null,"support":null,"plans":[],"only_null":null,"wide":123456789012345678901234}',
    '{"support":{"languages":["en",null]},"plans":[null,{"label":null}],"rating":"NaN","reviews_count":3}',
    '{"mixed":{"hidden":{"deeper":1}},"grid":[[1,2],[],[2.0]],"deep":{"a":[{"b":{"c":[{"d":{"e":[true]}}]}}]}}',
    '{"mixed":"text","both":[1,{"x":1}],"whole":1.0,"flag":false,"":{"":1}}',
    "{}",
    '{"id":3,"rating":4',
    '{"id":4} trailing text',
    '{"id":5}{"id":6}',
    '{"id":5},{"id":6}',
    '{"id":7}]',
    "{'id':8}",
    '{"rating":NaN}',
    '[{"id":9}]',
    "null",
    "12",
    "\t",
    "",
    "  ",
]


def _make_export_lines():
    tsv_lines = [line.replace(",", "\t") for line in DELIMITED_LINES]
    files = {
        "a/one.csv": [*DELIMITED_LINES, None, DELIMITED_LINES[1]],
        "a/two.TXT": [*tsv_lines, "1,commas,do,not,separate,here,at all"],
        "a/three.Json": [*JSON_LINES, None, JSON_LINES[0]],
        "a/header only.CSV": DELIMITED_LINES[:1],
        "a/blank header.csv": [None, DELIMITED_LINES[1]],
        "a/old.csv.bak": DELIMITED_LINES,
        "csv": ["no dot"],
        "a.b/Été=1%": ["\U0001f680"],
        "ends in a dot.": [""],
    }
    lines = [
        (name, line_no, line)
        for name, content in files.items()
        for line_no, line in enumerate(content, start=1)
    ]
    return [
        {"line_id": line_id, "file_name": name, "line_no": line_no, "raw_line": line}
        for line_id, (name, line_no, line) in enumerate(lines)
    ]


def _make_uploads():
    csv_lines = [
        f"name{index},{_random.uniform(1, 5):.1f},{_random.randrange(500)}"
        for index in range(150)
    ]
    files = [
        ("in/1/data.csv", "\n".join(DELIMITED_LINES)),
        (
            "in/2/data.csv",
            "\r\n".join(["developer,rating,reviews_count", *csv_lines]) + "\r\n",
        ),
        (
            "in/3/Data.CSV",
            '\n  \r\n"Reviews_Count",DEVELOPER,Rating\r\n3,"two\r\n\r\nlines ""x""",4\n5,b,"2"',
        ),
        (
            "in/4/data.txt",
            "rating\treviews_count\tdeveloper\n1\t2\t3\n\t\n4\t5\t6\t7\n",
        ),
        ("in/5/data.json", "\r\n".join(JSON_LINES)),
        (
            "in/6/late keys.JSON",
            '{"Rating":1}\nnoise\n{"REVIEWS_COUNT":2,"Rating":3}\n{"Developer":null}\n',
        ),
        ("in/7/header.csv", "developer,rating,reviews_count"),
        ("in/8/numbers.csv", "rating,reviews_count\n4.5,1\nNaN,+2\n"),
        ("in/9/text.csv", "rating,reviews_count,developer\ngood,many,\n"),
        ("in/10/semicolons.csv", "developer;rating;reviews_count\na;1;2\n"),
        (
            "in/11/padded.csv",
            "developer, rating,reviews_count\na,1,99999999999999999999\n",
        ),
        (
            "in/12/pretty.json",
            '{\n  "developer": "a",\n  "rating": 1,\n  "reviews_count": 2\n}\n',
        ),
        ("in/13/empty.csv", ""),
        ("in/14/blank.txt", " \n\n  "),
        ("in/15/data.csv", None),
        ("in/16/failed.json", None),
        ("in/17/data.tsv", "developer\trating\treviews_count\n"),
        ("csv", "developer,rating,reviews_count\n"),
        (
            "in/19/one point.csv",
            "developer,rating,reviews_count\na,0.1,0.1\na,0.1,0.1\n ,0.1,0.1\n",
        ),
        ("in/20/", "no name"),
    ]
    return [
        {
            "upload_id": upload_id,
            "file_path": path,
            "uploaded_at": _START,
            "file_text": text,
        }
        for upload_id, (path, text) in enumerate(files, start=1)
    ]


def _make_requests():
    sources = [(False, upload_id) for upload_id in (*range(1, 21), 3, 404, None)]
    sources += [(True, 13), (None, None), (None, 2)]
    rows = [
        {
            "request_id": request_id,
            "requested_at": _START + timedelta(days=1 if upload_id in (3, 404) else 0),
            "use_catalog": use_catalog,
            "upload_id": upload_id,
        }
        for request_id, (use_catalog, upload_id) in enumerate(sources)
    ]
    return _add_duplicates(rows)


TABLES = {
    "app_listings": _make_listings(),
    "listing_updates": _make_updates(),
    "fit_timings": _make_timings(),
    "export_lines": _make_export_lines(),
    "uploads": _make_uploads(),
    "analysis_requests": _make_requests(),
    "part": [
        {
            "p_partkey": key,
            "p_name": _random.choice(NAMES),
            "p_size": _random.choice([None, 0, 1, 2, 3, 50]),
            "p_retailprice": _random.choice(
                [None, math.nan, math.inf, -1.0, 0.0, 900.5, 901.0, 1000.25]
            ),
        }
        for key in range(60)
    ],
}
