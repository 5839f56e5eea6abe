"""Minimal synthetic song and log feeds, with one record per star schema rule."""

from tests.support import epoch_ms, write_lines


def _record(song_id, title, artist, location=None, **fields):
    artist_id, artist_name = artist
    artist_fields = {
        "artist_id": artist_id,
        "artist_name": artist_name,
        "artist_location": location,
    }
    return {"song_id": song_id, "title": title, **artist_fields, **fields}


def _make_event(user_id, level, page, ts, artist=None, song=None):
    return {
        "userId": user_id,
        "level": level,
        "page": page,
        "ts": ts,
        "artist": artist,
        "song": song,
    }


NORTH = ("A1", "North/South")
ECHO = ("A2", "Echo")
SOLO = ("A3", "Solo")
MONDAY = epoch_ms("2018-12-31")
SUNDAY = epoch_ms("2019-01-06")

SONGS = [
    _record("S1", " Blue Hour ", NORTH, "Oslo", year=2001, duration=200.5),
    _record("S2", "Late", NORTH, "Bergen", year=2010, duration=180),
    _record("S3", "Twin", ECHO, "", year=0, duration=90),
    _record("S3", "Twin", ECHO, "Rome", duration=90),
    _record("S4", "Take One", NORTH, "Lund", year=2010, duration="n/a"),
    _record("S4", "Take Two", NORTH, year=70000),
    _record(" ", "No Id", SOLO, year="1999.9"),
    "{broken",
]
DECEMBER_EVENTS = [
    _make_event("1", "free", "NextSong", MONDAY + 100, "north/south", "BLUE HOUR"),
    _make_event("1", "paid", "Home", MONDAY + 100_000),
]
JANUARY_EVENTS = [
    _make_event("2", "free", "NextSong", SUNDAY + 100, "Echo", "Twin"),
    _make_event("2", "paid", "NextSong", SUNDAY + 900, "Nobody", "Nothing"),
    _make_event("", "free", "NextSong", f"{SUNDAY + 1000}.0"),
    _make_event("3", "free", "NextSong", "soon", "Echo", "Twin"),
    _make_event("4", "free", "nextsong", SUNDAY + 100_000),
    _make_event("1", "paid", "CloseAccount", None),
    "{broken",
]


def write_feeds(root, december=True):
    """Write the feeds under ``root`` and return its path."""
    write_lines(root / "song_data/A/B/C/songs.json", SONGS)
    write_lines(root / "log_data/2019/01/events.json", JANUARY_EVENTS)
    if december:
        write_lines(root / "log_data/2018/12/events.json", DECEMBER_EVENTS)
    return str(root)
