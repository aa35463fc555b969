"""Generate a small synthetic test catalogue with many ties, nulls and extreme values."""

import math
import random

from linernotes.schemas import AUDIO_FEATURES, LISTING_SCHEMA
from tests.helpers import feed_timestamp

NAMES = [
    "Ana",
    "ana",
    " Ana",
    "Bo",
    "Zoë",
    "Zoë",
    "Ёж",
    "🎸",
    "ｚ",
    "",
    " ",
    "a|b",
    "Cy",
    "Di",
]
TITLES = [
    "Song",
    "song ",
    "Song - Live",
    "Song - A - B",
    " - x",
    "",
    'Say "hi", \\',
    "Two\nlines",
]
GENRES = ["pop", "Pop", "folk", "talk", "drone", "", "é", "rare"]
SCORES = [0.0, -0.0, 0.1, 0.25, 0.5, 0.7, 0.8, 0.81, 0.95, 1.0, 1e-6]
DURATIONS = [0, -1, 30, 2000, 2001, 4001, 6002, 200_000, 2**31 - 1, -(2**31)]
NON_FINITE = [math.nan, math.inf, -math.inf]

# Deliberately malformed CSV fields, and valid ones that look malformed.
CELLS = [
    *("", '""', " ", "n/a", "3:41", "yes"),
    *("1", "+7", "-0", "007", "1.5", "1.", ".5", "1e3", "1.5f"),
    *(
        '"1,5"',
        '"12"',
        "2147483648",
        "-2147483648",
        "9223372036854775808",
        "NaN",
        "nan",
        "0x10",
    ),
    *(
        "TRUE",
        "fAlSe",
        "t",
        "٣",
        " 5",
        '"5\n"',
        '"a ""b"", c"',
        '""""',
        "back\\",
        '"x\r\ny"',
        "#",
    ),
]


def _generate_listing(rng: random.Random) -> dict:
    genre = rng.choice(GENRES)
    row = {
        "track_id": (
            "hot" if rng.random() < 0.2 else f"{rng.choice('tT')}{rng.randrange(150)}"
        ),
        "artists": ";".join(rng.choices(NAMES, k=rng.choice([1, 1, 1, 2, 2, 3, 6]))),
        "album_name": rng.choice(["Hits", "hits", "", f"Album {rng.randrange(120)}"]),
        "track_name": rng.choice(TITLES),
        "popularity": rng.choice(
            [-15, -5, 0, 0, 1, 3, 5, 20, 20, 21, 22, 50, 80, 81, 100, 127]
        ),
        "duration_ms": rng.choice(DURATIONS),
        "explicit": genre != "folk" and rng.random() < 0.4,
        "key": rng.randrange(-1, 12),
        "mode": 1,
        "time_signature": None,
        "track_genre": genre,
        **{name: rng.choice(SCORES) for name in AUDIO_FEATURES},
        "tempo": rng.choice(
            [0.0, 99.99, 100.0, 120.0, 120.01, 3e38, rng.uniform(60, 61)]
        ),
        "loudness": rng.choice([-99.0, -4.0, rng.uniform(-12, 1), rng.uniform(-12, 1)]),
    }
    if genre == "talk":
        row["speechiness"] = 0.9
    if rng.random() < 0.04:
        row[rng.choice(AUDIO_FEATURES)] = rng.choice(NON_FINITE)
    return {name: None if rng.random() < 0.06 else value for name, value in row.items()}


def _generate_updates(rng: random.Random, count: int) -> list[dict]:
    updates = []
    for update_id in rng.sample(range(10 * count), count):
        row = _generate_listing(rng)
        if rng.random() < 0.3:
            popularity = rng.choice([5, 5, 5, 90, None])
            row.update(track_id="hot", track_genre="pop", popularity=popularity)
        fetch_offset = {
            "days": rng.choice([0, 1, 6, 7, 20]),
            "seconds": rng.randrange(0, 180, 7),
        }
        delay_hours = rng.choice([0, 0, 1, 1.001, 50, -30])
        row.update(
            update_id=update_id,
            fetched_at=None if rng.random() < 0.05 else feed_timestamp(**fetch_offset),
            published_at=feed_timestamp(**fetch_offset, hours=delay_hours),
            removed=rng.random() < 0.15,
        )
        updates.append(row)
    return updates + rng.choices(updates, k=count // 5)


def _generate_export_records(rng: random.Random, count: int) -> list[dict]:
    record = (
        "1,t1,Ana;Bo,Hits,Song,90,2000,true,0.9,0.5,1,-4,1,0.1,0.9,0,0.1,0.5,100,4,pop"
    )
    valid_cells = record.split(",")
    files = ["a.csv", "b c+d%20.csv", "_ü/=*~!" + "ж" * 30 + ".csv", ""]
    rows = [
        {"file_name": name, "record_no": 0, "raw_text": header}
        for name, header in zip(
            files, [",".join(LISTING_SCHEMA.names), "", ",".join(valid_cells)]
        )
    ]
    for record_no in range(1, count):
        corruption_rate = rng.choice([0, 0, 0.05, 0.6])
        cells = [
            rng.choice(CELLS) if rng.random() < corruption_rate else cell
            for cell in valid_cells + valid_cells
        ]
        text = ",".join(cells[: rng.choice([21, 21, 21, 21, 0, 1, 6, 20, 22, 30])])
        rows.append(
            {"file_name": rng.choice(files), "record_no": record_no, "raw_text": text}
        )
    return rows


def generate_edge_case_tables(seed: int, size: int = 600) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tracks = [_generate_listing(rng) for _ in range(size)]
    tracks += rng.choices(tracks, k=size // 5)
    numbers = rng.sample(range(-50, 10 * size), len(tracks))
    return {
        "tracks": [row | {"number": number} for row, number in zip(tracks, numbers)],
        "track_updates": _generate_updates(rng, size),
        "export_records": _generate_export_records(rng, size),
        "genres": [
            {"track_genre": "pop", "genre_family": "light"},
            {"track_genre": "folk", "genre_family": "light"},
            {"track_genre": "talk", "genre_family": "spoken"},
            {"track_genre": "drone", "genre_family": None},
            {"track_genre": "unused", "genre_family": "unused"},
        ],
        "column_rules": [
            {"column_name": "popularity", "min_value": 0.0, "max_value": 100.0},
            {"column_name": "energy", "min_value": 0.1, "max_value": 0.8},
            {"column_name": "tempo", "min_value": math.nan, "max_value": 120.0},
            {"column_name": "loudness", "min_value": -60.0, "max_value": math.nan},
            {"column_name": "key", "min_value": 8.0, "max_value": 2.0},
            {"column_name": "time_signature", "min_value": None, "max_value": None},
            {"column_name": "Tempo", "min_value": 0.0, "max_value": 1.0},
            {"column_name": "number", "min_value": 0.0, "max_value": 1.0},
        ],
    }
