"""Small synthetic tables that cover dirty data, edge cases and skew.

One account holds over a third of the interactions, one of its rows has hundreds of duplicates,
scores tie often, ids are negative or exceed 32 bits, and every nullable column has nulls.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from shelfrank.sources.csv_exports import HEADER
from tests.support import write_rows

SHARED_ACCOUNT = 1
USERS = [SHARED_ACCOUNT, -7, 2**40, 2**63 - 1, *range(2, 58)]
BOOKS = [-(2**63), 2**35, -3, *range(0, 1300, 2)]
GENRES = ("poetry", "Poetry", "sci fi/100%+")


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(11)
    tables = {
        "interactions": _generate_interactions(rng),
        "interaction_updates": edge_case_updates(),
        "interaction_csv_lines": edge_case_csv_lines(),
        "genre_json_lines": _generate_genre_lines(rng),
        "user_id_map": [(user, f"u{user}") for user in [*USERS[:-2], 900]],
        "book_id_map": [(book, f"b{book}") for book in [*BOOKS[:4], *BOOKS[6:], 9001]],
        "user_factors": _factors(rng, [*USERS[:5], *USERS[9:], 901]),
        "book_factors": _factors(rng, [*BOOKS[:7], *BOOKS[12:-9], 9003]),
        "ranked_lists": _generate_ranked_lists(rng),
        "tuning_trials": _generate_trials(rng),
        "book_genres": [
            (book, rng.choice([*GENRES, None])) for book in [*BOOKS[1:], 9004]
        ],
        "book_reviews": _generate_reviews(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_rows(data_dir, name, rows)


def edge_case_updates() -> list[tuple]:
    rng = random.Random(5)
    start = datetime(2025, 3, 29, 23, 59, 59)
    rows = []
    for update_id in range(600):
        event_time = start + timedelta(
            days=rng.randrange(12), seconds=rng.choice([0, 1, 9000])
        )
        delay = timedelta(seconds=rng.choice([-50, 3, 86_400, 86_401, 900_000]))
        operation = rng.choices(["upsert", "delete", "UPSERT ", "ping"], [30, 9, 1, 1])[
            0
        ]
        values = [None] * 3 if operation == "delete" else [1, rng.randint(-1, 6), 0]
        user = rng.choice([SHARED_ACCOUNT] * 8 + USERS[:14] + [777])
        book = rng.choice([*BOOKS[:30], 7001])
        fields = _inject_nulls(rng, (user, book, operation, *values, event_time))
        rows += [(update_id, *fields, event_time + delay)] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def edge_case_csv_lines() -> list[tuple]:
    # Deliberately corrupted lines.
    fields = [
        *(
            "",
            '""',
            '"4"',
            '"4',
            '"',
            '""4""',
            "+04",
            "-0",
            "-1",
            "+",
            " 4",
            "4 ",
            "4\t",
            "4.0",
        ),
        *(
            "4.",
            "1e3",
            "NULL",
            "٤",
            "4\N{LINE SEPARATOR}",
            "#4",
            "6",
            str(2**31 - 1),
            str(2**31),
        ),
        *(str(-(2**31)), str(-(2**63)), str(2**63), "0" * 40 + "1"),
    ]
    rows = [
        ("mixed.csv", line)
        for line in (HEADER, f" {HEADER}", "", "  ", "\t", "1;2;1;3;0")
    ]
    rows += [
        ("mixed.csv", line) for line in (",,,,", "1,2,1,3,0,", "1,2", "1," * 30_000)
    ]
    rows += [("clean.csv", "1,2,1,3,0")] * 3 + [
        ("Clean.csv", ",2,,,"),
        ("blank.csv", HEADER),
    ]
    for file_index, field in enumerate(fields):
        for column_index in range(5):
            values = ["1", "2", "1", "3", "0"]
            values[column_index] = field
            rows.append((f"export_{file_index}.csv", ",".join(values)))
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def _inject_nulls(rng: random.Random, row: tuple) -> tuple:
    return tuple(None if rng.random() < 0.02 else value for value in row)


def _generate_rating(rng: random.Random, user: int, book: int) -> int:
    is_preferred = user % 3 == book % 3
    return (4 if is_preferred else 1) + rng.randrange(2)


def _generate_interactions(rng: random.Random) -> list[tuple]:
    popularity = [1 / (rank + 4) for rank in range(len(BOOKS))]
    pairs = [(SHARED_ACCOUNT, book) for book in rng.choices(BOOKS, k=1500)]
    for user in USERS[1:-2]:
        pairs += [
            (user, book)
            for book in rng.choices(BOOKS, popularity, k=rng.randint(5, 90))
        ]
    rows = []
    for user, book in pairs:
        rating = rng.choices(
            [_generate_rating(rng, user, book), 0, -1, 6], [80, 18, 1, 0.3]
        )[0]
        flags = rng.choices([0, 1, 2], [30, 69, 1], k=2)
        rows.append(_inject_nulls(rng, (user, book, flags[0], rating, flags[1])))
    rows += [(SHARED_ACCOUNT, 4, 1, 5, 0)] * 900
    rows += [
        (USERS[-2], book, 1, 3 if n < 10 else 0, 0) for n, book in enumerate(BOOKS[:15])
    ]
    return rows + [(USERS[-1], 0, 1, 1, 0)] * 11


def _factors(rng: random.Random, ids: list[int]) -> list[tuple]:
    rows = []
    for index, key in enumerate(ids):
        features = [rng.randint(-4, 4) / 4 for _ in range(10)]
        if index % 13 == 3:
            features = [0.0] * 10
        elif index % 5 == 4:
            features = rows[0][1]
        rows.append((key, features, rng.randint(2, 4) / 2))
    return rows


def _generate_genre_lines(rng: random.Random) -> list[tuple]:
    lines = [("poetry", '{"user_id": "u2", "book'), ("poetry", " "), ("empty", "null")]
    for genre, n_lines in zip(GENRES, (700, 400, 400), strict=True):
        for _ in range(n_lines):
            user = rng.choice(USERS[:20])
            book = rng.choice([*BOOKS[:40], 9001])
            record = {
                "user_id": f"u{user}",
                "book_id": f"b{book}",
                "rating": _generate_rating(rng, user, book),
                "review_text": rng.choice(["", f"Word{book % 3} and more"]),
            }
            lines.append((genre, json.dumps(record)))
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _generate_reviews(rng: random.Random) -> list[tuple]:
    books = [None, 7777, *[4] * 300, *rng.choices(BOOKS, k=600)]
    templates = ["", None, "Word{} and more", "WORD{}!"]
    reviews = [(book, rng.choice(templates)) for book in books]
    return [
        (n, b, text and text.format((b or 0) % 3))
        for n, (b, text) in enumerate(reviews)
    ]


def _generate_ranked_lists(rng: random.Random) -> list[tuple]:
    rows = [("silent", 2, None), ("silent", 3, []), ("nobody", None, [None, 7777])]
    for _ in range(40):
        books = rng.choices([*BOOKS[:60], None, 7777], k=rng.choice([1, 9, 120, 700]))
        user = rng.choice([None, 999, *USERS[:8]])
        rows.append((rng.choice(["alpha", "Alpha", "beta"]), user, books))
    return [(list_id, *row) for list_id, row in enumerate(rows)]


def _generate_trials(rng: random.Random) -> list[tuple]:
    invalid_values = [None, float("nan"), float("inf"), float("-inf")]
    rows = [(900, 99, "als", 5, 0.1, None, None, invalid_values[1])]
    for trial_id in range(150):
        params = (
            rng.choice([5, 10, None]),
            rng.choice([0.0, -0.0, 0.1, 1.0, *invalid_values[:3]]),
            rng.choice([0.01, 0.1, None]),
            rng.choice(["adagrad", "adadelta", None]),
        )
        search = (rng.randrange(8), rng.choice(["als", "als", "bpr", "ALS"]))
        rows.append(
            (
                trial_id,
                *search,
                *params,
                rng.choice([0.5, 0.75, 0.9] * 3 + invalid_values),
            )
        )
    return rows
