"""Integrity checks find injected violations; cascades and restricted deletes behave as declared."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza import schema as S
from cadenza.catalog import empty_catalog
from cadenza.operators import integrity as I

T0 = dt.datetime(2024, 1, 1)
CLOCK = dt.datetime(2024, 3, 1)


def _loose(schema: T.StructType) -> T.StructType:
    """The schema with every column nullable, so tests can inject nulls."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, _loose(schema))


def _users(spark, rows):
    return _df(spark, rows, S.APP_USERS)


def test_not_null_reports_table_rule_and_key(spark):
    # Made-up accounts, one with a missing email.
    users = _users(spark, [(1, "ann", "a@x.test", "h", T0), (2, "bo", None, "h", T0)])
    members = _df(spark, [(5, "t1", None)], S.PLAYLIST_SONGS)
    got = {tuple(r) for r in I.check_not_null({"app_users": users, "playlist_songs": members}).collect()}
    assert got == {("app_users", "not_null:email", "2"), ("playlist_songs", "not_null:date_added", "5/t1")}


def test_unique_counts_repeated_keys(spark):
    users = _users(spark, [(1, "ann", "a@x.test", "h", T0), (1, "bo", "a@x.test", "h", T0), (3, "Ann", "c@x.test", "h", T0)])
    got = {tuple(r) for r in I.check_unique({"app_users": users}).collect()}
    assert got == {("app_users", "user_id", "1", 2), ("app_users", "email", "a@x.test", 2)}


def test_lengths_ignore_trailing_spaces(spark):
    users = _users(spark, [(1, "u" * 50 + "   ", "a@x.test", "h", T0), (2, "u" * 51, "b@x.test", "h", T0)])
    got = {tuple(r) for r in I.check_lengths({"app_users": users}).collect()}
    assert got == {("app_users", "username", "2")}


def test_references_find_missing_parents(spark):
    users = _users(spark, [(1, "ann", "a@x.test", "h", T0)])
    playlists = _df(spark, [(10, 1, "Mix", T0.date(), T0), (11, 9, "Orphan", T0.date(), T0)], S.PLAYLISTS)
    members = _df(spark, [(10, "t1", T0), (12, "t1", T0), (10, "zz", T0)], S.PLAYLIST_SONGS)
    songs = _df(
        spark,
        [(1, "t1", 1, "Sun", 1, 1000, None, False, 0.5, 0.5, 0, -5.0, 1, 0.5, 0.5, 0.5, 0.5, 0.5, 120.0, 4, "pop", T0)],
        S.SONGS,
    )
    tables = {"app_users": users, "playlists": playlists, "playlist_songs": members, "songs": songs}
    got = {tuple(r) for r in I.check_references(tables).collect()}
    assert got == {
        ("playlists", "user_id", "11"),
        ("playlist_songs", "playlist_id", "12/t1"),
        ("playlist_songs", "track_id", "10/zz"),
    }


@pytest.mark.parametrize(
    "year,broken", [(None, False), (1899, True), (1900, False), (2025, False), (2026, True)]
)
def test_release_year_domain(spark, year, broken):
    cat = empty_catalog(spark)
    albums = _df(spark, [(1, "Dawn", 1, year, T0)], S.ALBUMS)
    got = I.check_domains(cat.replace(albums=albums), CLOCK).collect()
    assert bool(got) is broken


def test_song_domains_and_billing(spark):
    cat = empty_catalog(spark)
    songs = _df(
        spark,
        [(1, "t1", 1, "Sun", 101, 0, None, False, 1.5, 0.5, 12, -5.0, 2, 0.5, 0.5, 0.5, 0.5, float("nan"), 0.0, 0, "pop", T0)],
        S.SONGS,
    )
    credits = _df(spark, [(1, 1, 0)], S.SONG_ARTISTS)
    got = {r["rule"] for r in I.check_domains(cat.replace(songs=songs, song_artists=credits), CLOCK).collect()}
    assert got == {
        "domain:popularity", "domain:duration_ms", "domain:danceability", "domain:track_key", "domain:mode",
        "domain:valence", "domain:tempo", "domain:time_signature", "domain:billing_order",
    }


def test_cascades_and_restricted_deletes(spark):
    cat = empty_catalog(spark).replace(
        app_users=_users(spark, [(1, "ann", "a@x.test", "h", T0), (2, "bo", "b@x.test", "h", T0)]),
        playlists=_df(spark, [(10, 1, "Mix", T0.date(), T0), (11, 2, "Mix", T0.date(), T0)], S.PLAYLISTS),
        playlist_songs=_df(spark, [(10, "t1", T0), (11, "t1", T0)], S.PLAYLIST_SONGS),
        artists=_df(spark, [(1, "Ann", None, T0), (2, "Bo", None, T0), (3, "Cy", None, T0)], S.ARTISTS),
        albums=_df(spark, [(1, "Dawn", 1, None, T0), (2, "Dusk", 3, None, T0)], S.ALBUMS),
        song_artists=_df(spark, [(1, 2, 1)], S.SONG_ARTISTS),
        songs=_df(
        spark,
            [(1, "t1", 1, "Sun", 1, 1000, None, False, 0.5, 0.5, 0, -5.0, 1, 0.5, 0.5, 0.5, 0.5, 0.5, 120.0, 4, "pop", T0)],
            S.SONGS,
        ),
    )
    after = I.cascade_delete_users(cat, cat.app_users.where(F.col("user_id") == 1))
    assert [r["user_id"] for r in after.app_users.collect()] == [2]
    assert [r["playlist_id"] for r in after.playlists.collect()] == [11]
    assert [r["playlist_id"] for r in after.playlist_songs.collect()] == [11]
    kept, blocked = I.restrict_delete(cat, cat.artists.select("artist_id"), cat.albums.select("album_id"))
    assert {tuple(r) for r in blocked.collect()} == {("artist", 1), ("artist", 2), ("artist", 3), ("album", 1)}
    assert [r["album_id"] for r in kept.albums.collect()] == [1]
    mapping = spark.createDataFrame([(1, 101)], "old long, new long")
    rekeyed = I.cascade_rekey(cat, "app_users", mapping)
    assert sorted(r["user_id"] for r in rekeyed.playlists.collect()) == [2, 101]
