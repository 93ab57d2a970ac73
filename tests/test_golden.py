"""Golden results on a small hand-made feed, reload idempotency and exact rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cadenza import schema as S
from cadenza.plans import reports as R
from cadenza.plans.load import LoadError, load_catalog, loaded_catalog
from cadenza.sources.feed import read_feed

CLOCK = dt.datetime(2024, 3, 1)

# (source_row, track_id, artists, album_name, track_name, popularity, energy, track_genre)
EDGE_LINES = [
    (0, "t1", "Ann;Bo", "Dawn", "Sun", 80, 0.75, "acoustic"),
    (1, "t1", "Cy;Ann", "Hits", "Sun", 95, 0.75, "pop"),
    (2, " t2 ", " Bo ;;Cy", " Dawn ", "Moon", 80, 0.74, "acoustic"),
    (3, "t3", ";Dee", "Lost", "Star", 99, 0.9, "rock"),
    (4, "t3", "Ann;Ann", "Dawn", "Star", 0, 1.0, "rock"),
    (5, "t4", ";Eve", "Lost", "Void", 50, 0.5, "rock"),
    (6, "t5", "Ann", "Dawn", "Sun", 100, 0.0, "acoustic"),
    (7, "t6", None, "X", "Y", 50, 0.5, "pop"),
    (8, "t7", "Fay", " ", "Y", 50, 0.5, "pop"),
    (9, "t8", "Fay", "X", "Y", 101, 0.5, "pop"),
    (10, "t9", "Fay", "X", "Y", 50, 1.01, "pop"),
]


def _feed(spark, lines=EDGE_LINES):
    rows = [
        (r, t, a, al, tn, p, 200001, False, 0.5, e, 0, -5.0, 1, 0.5, 0.5, 0.5, 0.5, 0.5, 120.0, 4, g)
        for r, t, a, al, tn, p, e, g in lines
    ]
    return spark.createDataFrame(rows, S.FEED_SCHEMA)


@pytest.fixture(scope="module")
def edge(spark):
    return load_catalog(spark, _feed(spark), as_of=CLOCK)


def test_staging_keeps_clean_lines(edge):
    assert sorted(r["source_row"] for r in edge.raw_tracks.collect()) == [0, 1, 2, 3, 4, 5, 6]


def test_artists_and_albums(edge):
    assert sorted((r["artist_id"], r["name"]) for r in edge.artists.collect()) == [
        (1, "Ann"), (2, "Bo"), (3, "Cy"), (4, "Dee"), (5, "Eve"),
    ]
    assert sorted((r["album_id"], r["title"], r["primary_artist_id"]) for r in edge.albums.collect()) == [
        (1, "Dawn", 1), (2, "Dawn", 2), (3, "Hits", 3),
    ]


def test_songs_and_credits(edge):
    assert sorted((r["song_id"], r["track_id"], r["album_id"], r["popularity"]) for r in edge.songs.collect()) == [
        (1, "t1", 1, 80), (2, "t2", 2, 80), (3, "t3", 1, 0), (4, "t5", 1, 100),
    ]
    assert sorted(tuple(r) for r in edge.song_artists.select("song_id", "artist_id", "billing_order").collect()) == [
        (1, 1, 1), (1, 2, 2), (1, 3, 1), (2, 2, 1), (2, 3, 3), (3, 1, 1), (3, 4, 2), (4, 1, 1),
    ]


def test_browse_catalog_order_and_credits(edge):
    got = [(r["track_id"], r["artists"]) for r in R.browse_catalog(edge).collect()]
    assert got == [("t5", "Ann"), ("t2", "Bo, Cy"), ("t1", "Ann, Cy, Bo"), ("t3", "Ann, Dee")]


def test_genre_stats_and_prolific_artists(edge):
    assert [(r["genre"], r["song_count"], r["average_popularity"]) for r in R.genre_stats(edge).collect()] == [
        ("acoustic", 3, Decimal("86.67")), ("rock", 1, Decimal("0.00")),
    ]
    assert [(r["artist_name"], r["track_count"]) for r in R.prolific_artists(edge).collect()] == [
        ("Ann", 3), ("Bo", 2), ("Cy", 2), ("Dee", 1),
    ]


def test_search_lists_only_matching_credits(edge):
    assert [(r["track_id"], r["artists"]) for r in R.search_songs(edge, search="bo").collect()] == [
        ("t1", "Bo"), ("t2", "Bo"),
    ]
    assert [(r["track_id"], r["artists"]) for r in R.search_songs(edge, search="sun").collect()] == [
        ("t5", "Ann"), ("t1", "Ann, Cy, Bo"),
    ]
    assert R.search_songs(edge, search="sun", offset=5).collect() == []


def test_search_wildcards_and_escapes(spark):
    lines = [
        (0, "w1", "Ann", "A", "ab", 10, 0.5, "pop"),
        (1, "w2", "Ann", "A", "a%b", 20, 0.5, "pop"),
        (2, "w3", "Ann", "A", "xyz", 30, 0.5, "pop"),
    ]
    cat = load_catalog(spark, _feed(spark, lines), as_of=CLOCK)
    assert {r["track_id"] for r in R.search_songs(cat, search="a_b").collect()} == {"w2"}
    assert {r["track_id"] for r in R.search_songs(cat, search="%").collect()} == {"w1", "w2", "w3"}
    assert {r["track_id"] for r in R.search_songs(cat, search="a\\b").collect()} == {"w1"}


def test_uncredited_song_absent_from_browse_present_in_search(spark, edge):
    bare = edge.replace(song_artists=edge.song_artists.where(F.col("song_id") != 4))
    assert "t5" not in {r["track_id"] for r in R.browse_catalog(bare).collect()}
    found = {r["track_id"]: r["artists"] for r in R.search_songs(bare, search="sun").collect()}
    assert found["t5"] is None


def test_repeated_source_row_fails_the_load(spark):
    lines = EDGE_LINES[:2] + [(1, "t2", "Bo", "Dawn", "Moon", 80, 0.5, "pop")]
    with pytest.raises(LoadError):
        load_catalog(spark, _feed(spark, lines), as_of=CLOCK)


def test_overlong_winning_genre_fails_the_load(spark):
    lines = [(0, "t1", "Ann", "Dawn", "Sun", 80, 0.5, "g" * 101)]
    with pytest.raises(LoadError):
        load_catalog(spark, _feed(spark, lines), as_of=CLOCK)


def test_reloading_a_delivery_changes_nothing(spark, small_dir):
    first = loaded_catalog(spark, small_dir)
    again = load_catalog(spark, read_feed(spark, small_dir), first, as_of=CLOCK)
    for name in ("artists", "albums", "songs", "song_artists"):
        a = first.table(name).drop("created_at") if "created_at" in first.table(name).columns else first.table(name)
        b = again.table(name).select(*a.columns)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name
    assert again.last_ids == first.last_ids
