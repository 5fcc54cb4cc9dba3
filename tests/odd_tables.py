"""Small synthetic input tables made up mostly of edge cases.

The data has duplicate keys, skew towards one community and one author, edits that move posts
between communities, a log whose sequence disagrees with its run times, and malformed records.
"""

import csv
import io
import json
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

from tests.building import at, write_table
from threadmood.schemas import LISTING, METRICS, POSTS, SCORES, TABLES

# word: (valence, polarity, subjectivity)
LEXICON = {
    "good": (1.9, 0.7, 0.6),
    "great": (3.1, 0.8, 0.875),
    "bad": (-2.5, -0.7, 0.65),
    "awful": (-1.9, -1.0, 1.0),
    "bug": (-0.3, None, None),
    "café": (0.1, 0.25, 0.125),
    "οδος": (0.2, None, 0.5),
    "好": (2.0, 0.5, 0.5),
    "flat": (0.0, 0.0, 0.25),
    "odd": (None, -0.125, 0.75),
    "no": (-1.2, None, None),
    "however": (-0.4, None, None),
}
MODIFIERS = {
    "not": "negator",
    "no": "negator",
    "don't": "negator",
    "very": "booster",
    "but": "contrast",
    "however": "contrast",
}
WEIGHTS = {
    "good": 0.75,
    "great": 1.5,
    "bad": -1.0,
    "awful": -2.0,
    "bug": -0.25,
    "café": 0.125,
}

_WORDS = [
    *LEXICON,
    *MODIFIERS,
    "GOOD",
    "BAD",
    "ΟΔΟΣ",
    "İyi",
    "Release",
    "release",
    "bugs",
    "don’t",
]
_WORDS += ["'", "the", "kiln", "cafe\u0301", "x1y"]
_SEPARATORS = [
    " ",
    " ",
    " ",
    "! ",
    ", ",
    "\n",
    "\r\n",
    "\t",
    '"',
    "\\",
    "\u00a0",
    "🙂",
    ".\r",
]
_DEGENERATE_TEXTS = [
    None,
    "",
    " ",
    "\u3000\n",
    "NA",
    "null",
    "!!!",
    "#1",
    '""',
    " good ",
]
_COMMUNITIES = (
    ["python"] * 4 + ["technology"] * 2 + ["Python", "", "a/b=c", "ñandú", None]
)
_DAYS = [
    "2024-01-01",
    "2024-01-31",
    "2024-02-01",
    "2024-03-01",
    "2024-03-10",
    "2024-03-15",
]
_DAYS += ["2024-03-25", "2024-03-31", "2024-04-01"]
_SIGNED_SCORES = [
    -1.0,
    -0.95,
    -0.9,
    -0.9,
    -0.5,
    -0.0,
    0.0,
    0.1,
    0.5,
    0.9,
    1.0,
    1.5,
    None,
    nan,
    inf,
    -inf,
]


def random_edge_case_text(random: Random) -> str | None:
    """Return a short text built from the test vocabulary, or a degenerate value such as None."""
    if random.random() < 0.15:
        return random.choice(_DEGENERATE_TEXTS)
    pieces = (
        random.choice(_WORDS) + random.choice(_SEPARATORS)
        for _ in range(random.randint(1, 12))
    )
    return "".join(pieces)


def _random_timestamp(random: Random) -> datetime:
    """Return a timestamp on or near a date boundary used by the named queries."""
    offset = random.choice(
        [0, 0, 1, -1, 1800, 3600, 3601, random.randint(-90_000, 90_000)]
    )
    return at(random.choice(_DAYS)) + timedelta(seconds=offset)


def _random_post_id(random: Random) -> str | None:
    ids = ["hot", None, "", "007", f"p{random.randrange(200)}"]
    return random.choices(ids, weights=[6, 1, 1, 1, 31])[0]


def _random_listing(random: Random) -> dict:
    created = _random_timestamp(random).replace(tzinfo=UTC).timestamp()
    return {
        "id": _random_post_id(random),
        "title": random_edge_case_text(random),
        "selftext": (
            "very good kiln " * 200
            if random.random() < 0.02
            else random_edge_case_text(random)
        ),
        "url": random.choice([None, "", "https://forum.example/?a=1,2"]),
        "author": random.choice(
            ["bot", "bot", None, "", "None", f"u{random.randrange(20)}"]
        ),
        "score": random.choice([None, 0, 1, 1, -5, 7, 2**40]),
        "created_utc": random.choices([created, None, nan, inf], [37, 1, 1, 1])[0],
        "num_comments": random.choice([None, 0, 2, 3]),
        "permalink": random.choice([None, "/c/x/"]),
        "link_flair_text": random.choice([None, "", "Help", "help", "Help "]),
        "community": random.choice(_COMMUNITIES),
    }


def _random_submissions(random: Random) -> list[dict]:
    rows = [
        _random_listing(random)
        | {"fetch_id": 3 * n, "fetched_at": _random_timestamp(random)}
        for n in range(500)
    ]
    rows += random.choices(rows, k=60)
    return random.sample(rows, len(rows))


def _random_history(random: Random) -> list[dict]:
    def random_metric() -> float | None:
        return (
            random.choice(_SIGNED_SCORES) if random.random() < 0.3 else random.random()
        )

    rows = []
    for seq in random.sample(range(5000), 700):
        timestamp = _random_timestamp(random) + timedelta(
            microseconds=random.choice([0] * 9 + [500_000])
        )
        rows.append(
            {name: random_metric() for name in METRICS}
            | {
                "seq": seq,
                "run_id": random.randrange(5),
                "scored_at": _random_timestamp(random),
                "community": random.choice(_COMMUNITIES),
                "id": _random_post_id(random),
                "timestamp": None if random.random() < 0.05 else timestamp,
                "flair": random.choice([*_SIGNED_SCORES, random.uniform(-1, 1)]),
            }
        )
    return rows


def _random_payload(random: Random) -> str | None:
    post = _random_listing(random)
    post["score"] = random.choice([post["score"], "12", "hidden", 1.5, True])
    post["created_utc"] = random.choice(
        [post["created_utc"]] * 4 + [str(post["created_utc"]), "x"]
    )
    fields = {
        name: post[name]
        for name in random.sample(LISTING.names, len(LISTING.names) - 1)
    }
    line = json.dumps(
        {"media": {"id": "m1"}} | fields, ensure_ascii=random.random() < 0.5
    )
    malformed = [
        None,
        "",
        "[]",
        "null",
        "{}",
        line[:-7],
        line + " x",
        line + line,
        f"[{line}]",
    ]
    return random.choice(malformed) if random.random() < 0.2 else line


def _random_posts_csv(random: Random) -> str:
    header = random.sample([*POSTS.names, "note"], random.choice([11, 12, 12]))
    content = io.StringIO()
    writer = csv.writer(content, lineterminator=random.choice(["\n", "\r\n"]))
    writer.writerow(header)
    for _ in range(random.randrange(12)):
        invalid_dates = ["2024-02-30 10:00:00", "2024-1-1", ""]
        publish_date = random.choice(
            [str(_random_timestamp(random))] * 8 + invalid_dates
        )
        post = _random_listing(random) | {
            "publish_date": publish_date,
            "score": random.choice([3, "hidden"]),
        }
        fields = [post.get(name) for name in header]
        writer.writerow(
            random.choices([fields, fields[:4], [*fields, "x"], []], [12, 1, 1, 1])[0]
        )
    return content.getvalue() + random.choice(["", "", 'p9,"cut off\nin the middle'])


def _random_scores_csv(random: Random) -> str:
    header = random.sample(SCORES.names, random.choice([7, 8, 8]))
    lines = [",".join(header)]
    for _ in range(random.randrange(15)):
        row = {
            m: random.choice(["", "nan", "inf", "x", "1e-3", "-0.5", "1"])
            for m in METRICS
        }
        row["timestamp"] = random.choice(
            [str(_random_timestamp(random))] * 6 + ["", "2024-13-01 00:00:00"]
        )
        line = ",".join(row[name] for name in header)
        lines.append(random.choice([line] * 6 + ["", lines[0], lines[-1], "0.5,0.5"]))
    return random.choice(["\n", "\r\n"]).join(lines)


def _random_reply(random: Random) -> list | None:
    def random_answer() -> dict:
        label = random.choice(
            ["POSITIVE", "NEGATIVE", "NEGATIVE", "negative", " NEGATIVE", None]
        )
        return {
            "label": label,
            "confidence": random.choice([0.5, 0.7, 0.9, 1.0, None, nan, inf]),
        }

    return random.choice(
        [
            None,
            [],
            [None],
            [random_answer()],
            [random_answer()],
            [random_answer(), random_answer()],
        ]
    )


def _random_tables(random: Random) -> dict[str, list[dict]]:
    def random_community() -> str:
        return random.choice(_COMMUNITIES) or "closed"

    search_queries = [
        None,
        "",
        "?!",
        "Release bug",
        "good, GOOD",
        "CAFÉ",
        "don't",
        "qqq",
    ]
    labels = ["POSITIVE", "POSITIVE", "NEGATIVE", "NEGATIVE", "positive", None]
    return {
        "submissions": _random_submissions(random),
        "score_history": _random_history(random),
        "listing_lines": [
            {
                "line_id": n,
                "file_name": "dump.jsonl",
                "payload": _random_payload(random),
            }
            for n in range(150)
        ],
        "post_files": [
            {
                "file_id": 99 - n,
                "community": random_community(),
                "content": _random_posts_csv(random) if n else "",
            }
            for n in range(30)
        ],
        "score_files": [
            {
                "file_id": n,
                "community": random_community(),
                "content": _random_scores_csv(random) if n else "",
            }
            for n in range(12)
        ],
        "classifier_outputs": [
            {
                "output_id": n,
                "id": _random_post_id(random),
                "model_version": random.choice(["v1", "v2", "v3"]),
                "answers": _random_reply(random),
            }
            for n in range(500)
        ],
        "post_labels": [
            {"id": f"p{n}", "label": random.choice(labels)} for n in range(20, 220)
        ],
        "collect_requests": [
            {
                "request_id": n,
                "community": random_community(),
                "search_query": search_queries[n % len(search_queries)],
                "start_date": at(random.choice(_DAYS[:5])),
                "end_date": at(random.choice(_DAYS[3:])),
                "max_posts": random.choice([None, 1, 7, 30, 2**62]),
            }
            for n in range(24)
        ],
        "lexicon": [
            dict(zip(TABLES["lexicon"].names, (word, *values)))
            for word, values in LEXICON.items()
        ],
        "modifiers": [{"word": word, "kind": kind} for word, kind in MODIFIERS.items()],
        "word_weights": [
            {"word": word, "weight": weight} for word, weight in WEIGHTS.items()
        ],
    }


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write all input tables with edge-case data to a folder and return its path."""
    for name, rows in _random_tables(Random(seed)).items():
        write_table(folder / f"{name}.parquet", TABLES[name], rows)
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    """Write all input tables with no rows to a folder and return its path."""
    for name, schema in TABLES.items():
        write_table(folder / f"{name}.parquet", schema, [])
    return str(folder)
