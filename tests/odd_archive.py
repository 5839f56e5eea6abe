"""Generate a small archive in which nearly every row is an edge case.

All names and corrupt values are synthetic. Values are drawn from low-cardinality pools, so ties,
duplicates and conflicts are common. The data is skewed: one user, one session and one song each
account for a third of the log.
"""

import json
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from dimlake.sources.feeds import LOG_FEED, SONG_FEED
from tests.support import at, epoch_ms

ARTISTS = [
    "Weiß",
    "WEISS",
    "North/South",
    "007",
    "50% = half",
    "Тише",
    "Echo",
    " echo ",
    "Moth",
]
TITLES = [
    "Blue Hour",
    "BLUE HOUR",
    "Blue Hours",
    "Straße",
    "Été",
    "Été",
    "Go",
    "No",
    "Moon 🌙",
]
TYPOS = [
    "Blue Huor",
    "Ble Hor",
    "Strase",
    "Moon",
    "Moon ☀",
    "G",
    "Nothing like it",
    "Blue  Hour",
]
PAGES = [
    "Home",
    "Advert",
    "Advert",
    "Upgrade",
    "ConfirmUpgrade",
    "nextsong",
    "Like",
    "NextSong\t",
]
AGENTS = [
    '"App/1 (X; Phone) E/2"',
    "app/2 (X; car) (Y; tablet)",
    "/3 (X; desktop)",
    "bare",
    "A b/",
]
LENGTHS = [
    "200",
    "200.5",
    "199.5",
    "1",
    "0",
    "-1",
    "2.4e2",
    "3601",
    "86400",
    "86401",
    "1e300",
]
BAD_NUMBERS = ["n/a", "1.7E12", ".5", "1,5", "99999999999999999999", "NaN", "Infinity"]

# Year, month and week boundaries, and hours that DST skips or repeats in some time zones.
BASE_TIMESTAMPS = [
    "2024-11-03 01:30",
    "2024-12-01 00:00",
    "2024-12-24 00:00",
    "2024-12-30 00:00",
    "2025-01-01 00:00",
    "2025-01-02 00:00",
    "2025-01-08 00:00",
    "2025-01-28 00:00",
    "2025-02-01 00:00",
    "2025-03-09 02:30",
]
OFFSETS = [-3600, -1801, -1800, -30, -29, -1, 0, 0, 1, 30, 1799, 1800, 3601, 7200]
DELAYS = [-5, 0, 60, 3600, 86_400, 86_400.5, 86_401, 604_800, 604_800.5, 3_000_000]


def write_archive(archive_dir, n_events, seed):
    """Write all five archive tables and return the directory path."""
    rng = random.Random(seed)
    events = _with_duplicates(rng, [_random_event(rng) for _ in range(n_events)])
    songs = _with_duplicates(rng, [_random_song(rng) for _ in range(n_events // 40)])
    for feed, records in ((LOG_FEED, events), (SONG_FEED, songs)):
        column_types = {
            **dict.fromkeys(feed.raw_names, pa.string()),
            "landed_at": pa.timestamp("us"),
        }
        _write_table(archive_dir, feed.folder, records, column_types)
        column_types = {
            "file_path": pa.string(),
            "line_no": pa.int64(),
            "line_text": pa.string(),
        }
        _write_table(
            archive_dir, f"{feed.name}_lines", _lines(rng, feed, records), column_types
        )

    column_types = {
        "review_id": pa.int64(),
        **dict.fromkeys(["artist", "song", "length", "song_id"], pa.string()),
        "is_match": pa.bool_(),
        "reviewed_at": pa.timestamp("us"),
    }
    _write_table(
        archive_dir,
        "match_reviews",
        [_random_review(rng, n) for n in range(n_events // 20)],
        column_types,
    )
    return str(archive_dir)


def _random_event(rng):
    def choose_skewed(hot_value, others):
        return hot_value if rng.random() < 1 / 3 else rng.choice(others)

    base_ts = rng.choice(BASE_TIMESTAMPS)
    offset = rng.choice(OFFSETS)
    ts_ms = epoch_ms(base_ts) + 1000 * offset + rng.choice([0, 999])
    artist, title = choose_skewed(
        ("Echo", "Go"), [(a, t) for a in ARTISTS for t in TITLES + TYPOS]
    )
    user_id = choose_skewed(7, [*range(-1, 40), 2**63 - 1])
    page = choose_skewed(rng.choice(PAGES), ["NextSong"])
    record = {
        "userid": rng.choice([f"{user_id}", f"{user_id}.9", f"{user_id}\t"]),
        "sessionid": str(choose_skewed(5, range(150))),
        "iteminsession": str(
            rng.choice([*range(-1, 9), 65_535, 65_537, 2**31 - 1, 2**31])
        ),
        "ts": rng.choice(
            [*[f"{ts_ms}", f"{ts_ms}.0"] * 15, "-1", "-1001", f"{ts_ms}000", "soon"]
        ),
        "page": "CloseAccount" if rng.random() < 0.002 else page,
        "artist": choose_skewed(artist.lower(), [artist, artist, "Unsigned"]),
        "song": title,
        "length": rng.choice(LENGTHS[:7] * 10 + LENGTHS + BAD_NUMBERS),
        "level": rng.choice(["free", "free", "free", "paid", "paid", "Paid"]),
        "auth": "Logged In",
        "method": "PUT",
        "status": rng.choice(["200", "404", "70000"]),
        "firstname": "Quill",
        "lastname": rng.choice(["Ash", "Ash", "Öst"]),
        "gender": rng.choice(["F", "M", "X"]),
        "registration": rng.choice(
            [str(epoch_ms(BASE_TIMESTAMPS[user_id % 9])), *BAD_NUMBERS[:2]]
        ),
        "location": rng.choice(["Aßby, QA", "ASSBY, QA", "Up, Down, QB", "Nowhere"]),
        "useragent": rng.choice(AGENTS),
    }
    return _corrupt_fields(rng, record) | {
        "landed_at": at(base_ts, offset + rng.choice(DELAYS))
    }


def _random_song(rng):
    artist_index = rng.randrange(len(ARTISTS))
    record = {
        "song_id": rng.choice("Ss") + str(rng.randrange(25)),
        "title": rng.choice(TITLES),
        "duration": rng.choice(LENGTHS + BAD_NUMBERS),
        "year": rng.choice(
            ["0", "0.0", "1999.9", "2001", "2010", "-5", "70000", "32767"]
        ),
        "num_songs": rng.choice(["1", "+1", "one"]),
        "artist_id": f"A{2 * artist_index + rng.choice([0, 0, 0, 1, 1, 2])}",
        "artist_name": ARTISTS[artist_index],
        "artist_location": rng.choice(["aßby, qa", "Elsewhere"]),
        "artist_latitude": rng.choice(["1.5", "999", "n/a"]),
        "artist_longitude": rng.choice(["-3", "NaN"]),
    }
    landed_at = at(rng.choice(BASE_TIMESTAMPS)) + timedelta(
        microseconds=rng.randrange(2)
    )
    return _corrupt_fields(rng, record) | {"landed_at": landed_at}


def _random_review(rng, review_id):
    record = {
        "artist": rng.choice(ARTISTS),
        "song": rng.choice(TITLES + TYPOS),
        "length": rng.choice(LENGTHS + BAD_NUMBERS),
        "song_id": f"S{rng.randrange(30)}",
    }
    return _corrupt_fields(rng, record) | {
        "review_id": review_id,
        "is_match": rng.choice([True, False, None]),
        "reviewed_at": rng.choice([*map(at, BASE_TIMESTAMPS), None]),
    }


def _corrupt_fields(rng, record):
    if rng.random() < 0.01:
        return {}
    return {
        name: (
            rng.choice([None, "", " \t", f"  {value} "])
            if rng.random() < 0.08
            else value
        )
        for name, value in record.items()
    }


def _with_duplicates(rng, records):
    return records + rng.choices(records[:20], k=len(records) // 5)


def _lines(rng, feed, records):
    subdirs = ["2024/12", "2025/01"] if feed == LOG_FEED else ["A/B/C", "A/B/D"]
    valid_paths = [
        f"{feed.folder}/{subdir}/{name}.json"
        for subdir in subdirs
        for name in ("a", "b c+%")
    ]
    invalid_paths = [
        f"{feed.folder}/top.json",
        f"{valid_paths[0]}.tmp",
        valid_paths[0].replace("a.json", "x/y.json"),
    ]
    line_counts = dict.fromkeys(valid_paths + invalid_paths, 0)
    lines = []
    for record in records:
        fields = {
            f.source: record[f.raw_name] for f in feed.fields if f.raw_name in record
        }
        if rng.random() < 0.05:
            name = rng.choice(feed.fields).source
            fields[rng.choice([name, name.upper(), "surplus"])] = [1]
        text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
        if rng.random() < 0.1:
            text = rng.choice(
                ["", " \t", "{}", "null", "12", "no json", text[: len(text) // 2]]
            )
        path = rng.choice(valid_paths * 5 + invalid_paths)
        line_counts[path] += 1
        lines.append(
            {"file_path": path, "line_no": line_counts[path], "line_text": text}
        )
    return lines


def _write_table(archive_dir, name, records, column_types):
    table = pa.Table.from_pylist(records, pa.schema(column_types))
    pq.write_table(table, archive_dir / f"{name}.parquet", row_group_size=500)
