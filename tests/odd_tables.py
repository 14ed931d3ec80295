"""Generate a small edge-case dataset. All data, including the corrupted text, is synthetic."""

import random
from datetime import datetime, timedelta

import numpy as np

from matinee.sources.tables import N_GENRES, N_PAGE_FEATURES
from tests.helpers import add_rows

GUEST = 1
USERS = [GUEST, 789, -5, 0, 2**40, 2**63 - 1, *range(100, 134)]
MOVIES = [567, -(2**63), 0, 2**33, 2**33 + 2**32, *range(10, 65)]

TITLES = [
    None,
    "",
    "   ",
    "(1994)",
    "Red (Recut) Sky (1994)",
    "Red Sky (Book Two) ()",
    "((Nested)) Sky(2)line",
    "Café (été)",
    "Cafe\u0301 Red\xa0Sky",
    'Red "Sky  Red red',
    "\U0001f3ac \uff21 夜 Sky\tBlue",
    " ".join(f"w{number}" for number in range(40)) + " Red",
    " ".join(f"w{number}" for number in range(20, 50)) + " The",
]
DATES = [
    None,
    "",
    "94",
    "1994",
    "undated",
    "1994-03-07",
    "07-Mar-1994 ",
    "01-Jan-1900",
    "01-Jan-2005",
]
DATES += [
    "4-Feb-1971",
    "01-Jan-0000",
    "01-Jan-199\uff14",
    "+994",
    "994\n",
    "01-Jan-1995",
]
OCCUPATIONS = [
    None,
    "",
    " ",
    "baker",
    "Baker",
    "baker ",
    "pâtissier",
    "\uff21",
    "\U0001f3ac",
    "clerk",
]
CATEGORIES = [
    None,
    "?",
    '"?"',
    "",
    '""',
    "pets",
    '"pets',
    '"Pets"',
    '"pets "',
    "it's",
    "café",
    "a\\b",
]
LABELS = [None, "?", '"2"', " 1", "1.0", '"1', "01"]
NUMBERS = [
    None,
    "",
    "?",
    '"?"',
    "n/a",
    "NaN",
    "Infinity",
    "-inf",
    "1e999",
    "1f",
    "2d",
    "0x1p3",
    "1,5",
    "1_0",
]
NUMBERS += [
    " 1.5 ",
    "+.5",
    "5.",
    '"1.3E-03"',
    '1"2',
    "-0",
    "-0.0",
    ".",
    "1e",
    "\uff11",
    "1\u2028",
    "\x0b1",
]


def write(data_dir):
    """Write all ten tables, each split across several files, and return the directory path."""
    rng = random.Random(7)
    pages = _make_pages(rng, 130)
    tables = {
        "ratings": _make_ratings(rng),
        "user_profiles": _make_profiles(rng),
        "movies": _make_movies(rng),
        "user_factors": _vectors([*USERS[:-4], 9_999], seed=1),
        "movie_factors": _vectors([*MOVIES[:-12], 8_888], seed=2),
        "labeled_pages": [
            (3 * i - 50, *page) for i, page in enumerate(pages + pages[:5])
        ],
        "rating_lines": _simulate_delivery(rng, _make_rating_lines(rng)),
        "user_lines": _simulate_delivery(rng, _USER_LINES),
        "movie_lines": _simulate_delivery(rng, _make_movie_lines()),
        "page_lines": _simulate_delivery(rng, _make_page_lines(rng)),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        add_rows(data_dir, name, rows, n_files=3)
    return str(data_dir)


def _make_ratings(rng):
    """Generate skewed ratings: the guest user and one movie each have about a third of the rows."""
    rows = [
        (
            GUEST if rng.random() < 1 / 3 else rng.choice(USERS[1:]),
            567 if rng.random() < 1 / 3 else rng.choice(MOVIES),
            rng.choice([1, 2, 3, 4, 5] * 5 + [None, 0, -1, 6, 99]),
            rng.choice([None, -1, 0, 86_399, 86_400, 896_659_200, 896_745_600]),
        )
        for _ in range(600)
    ]
    rows += [(GUEST, movie, 3, 5) for movie in MOVIES[3:]] + [
        (789, movie, 4, 5) for movie in MOVIES[:20]
    ]
    return [(7 * i - 1_000, *row) for i, row in enumerate(rows + rows[:26])]


def _make_profiles(rng):
    edge_case_profiles = [
        (
            user,
            rng.choice([None, -1, 0, 30, 31, 999]),
            rng.choice([None, "", "F", "F ", "M", "m"]),
            rng.choice(OCCUPATIONS),
            rng.choice([None, "", " ", "01234", "1234", "A1B 2C3"]),
        )
        for user in [*USERS[3:], 7_777]
    ]
    return [
        (GUEST, 30, " ", "clerk", "00000"),
        (789, 0, "F", "baker", "1"),
        *edge_case_profiles,
    ]


def _make_movies(rng):
    words = ["The", "The", "Red", "Sky", "of", "Blue", "Night", "II"]
    titles = TITLES + ["The Night (1990)"] * 15
    ids = [*MOVIES[:3], *MOVIES[5:], 6_666]
    titles += [
        " ".join(rng.choices(words, k=rng.randint(1, 5))) for _ in ids[len(titles) :]
    ]
    rng.shuffle(titles)
    return [
        (movie, titles[i], DATES[i % len(DATES)], None, None, None)
        for i, movie in enumerate(ids)
    ]


def _vectors(ids, seed):
    """Generate random vectors: a third are identical, two are zero and two are parallel to another."""
    vectors = (
        np.random.default_rng(seed).normal(0.1, 0.3, (len(ids), 50)).astype(np.float32)
    )
    vectors[3::3] = vectors[0]
    vectors[[2, 7]] = 0
    vectors[4], vectors[5] = 2 * vectors[1], -vectors[1]
    return [(key, vector.tolist()) for key, vector in zip(ids, vectors)]


def _make_pages(rng, count):
    pages = []
    for i in range(count):
        label = rng.randint(0, 1)
        features = [
            f'"{rng.gauss(label * (j % 3) / 2, 1):.2f}"' for j in range(N_PAGE_FEATURES)
        ]
        features[i % 7] = NUMBERS[i % len(NUMBERS)]
        features[8:11] = ['"0"', "0.1", str(rng.randint(0, 1))]
        raw_label = LABELS[i // 9 % len(LABELS)] if i % 9 == 0 else f'"{label}"'
        pages.append(
            (
                "http://pages.example",
                str(i),
                '"a ""body',
                rng.choice(CATEGORIES),
                *features,
                raw_label,
            )
        )
    return pages


def _make_page_lines(rng):
    lines = ["\t".join(field or "" for field in page) for page in _make_pages(rng, 70)]
    return [*lines, "", lines[1] + "\t", '"a\tb"' + lines[2], lines[3][:40], "\t" * 26]


def _make_rating_lines(rng):
    midnight = 896_659_200
    timestamps = [0, 5, midnight - 86_401, midnight - 86_400, midnight, 10**18 - 1]
    lines = [
        f"{rng.choice([GUEST, 789, 42])}\t{rng.choice([567, 10, 11, 12, 99])}"
        f"\t{rng.randint(1, 5)}\t{rng.choice(timestamps)}"
        for _ in range(60)
    ]
    lines += [
        "",
        "\t\t\t",
        "user\titem\trating\tts",
        "1 2 3 4",
        "1\t2\t3",
        "1\t2\t3\t4\t",
        " 1\t2\t3\t4",
    ]
    lines += [
        "-1\t2\t3\t4",
        f"1\t{'9' * 19}\t3\t4",
        '"1\t2"\t3\t4',
        "1\t2\t3.5\t4",
        "1\t2\t\uff13\t4",
    ]
    return lines + [
        "1\t2\t0\tx",
        "1\t2\t3\t",
        "1\t2\t3\t4\u2028",
        "1\t2\t3\t4\x85",
        "007\t08\t5\t0009",
    ]


_USER_LINES = [
    "",
    "||||",
    "1||||",
    "id|age|gender|job|zip",
    "2|x|F|baker|1",
    "2|-1|F|baker|1",
    "3\t4\tF\tb\t1",
]
_USER_LINES += [
    '4|30|F|"a|b"|1',
    '5|007|m |"baker|00123',
    "5|999999999| | | ",
    "6|1234567890|F|b|1",
    "x|x|||",
]


def _make_movie_lines():
    genre_flags = "|".join("01"[i % 2] for i in range(N_GENRES))
    lines = [
        f"{10 + 40 * (i % 5)}|{title or ''}|{DATES[i] or ''}||u|{genre_flags}"
        for i, title in enumerate(TITLES)
    ]
    lines += [
        "",
        f"|Red|||u|{genre_flags}",
        f"x|New Sky|||u|{genre_flags}",
        f"7|a|b|||u|{genre_flags}",
        f"7|Sky|||u|{genre_flags}2",
    ]
    return lines + [f"7|Red Red|||u|{genre_flags[:-1]}", f"567|||||{genre_flags}"]


def _simulate_delivery(rng, lines):
    """Add line numbers and arrival timestamps, and duplicate every sixth row."""
    delays = [
        timedelta(),
        timedelta(microseconds=1),
        timedelta(hours=23, minutes=59),
        timedelta(days=1),
    ]
    rows = [
        (5 * i, datetime(1998, 6, 1) + rng.choice(delays), line)
        for i, line in enumerate(lines)
    ]
    return rows + rows[::6]
