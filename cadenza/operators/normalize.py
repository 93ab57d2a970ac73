"""Normalizing staged feed lines into artists, albums, songs and credits.

Each step reads all staged lines (losing listings included) and returns only the
rows to add: those whose natural key is new, numbered after the last id the table
ever issued.  Existing rows are never changed, so loading the same feed twice adds
nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.catalog import Catalog
from cadenza.functions.text import artist_tokens, primary_artist, strip_spaces
from cadenza.operators.keys import assign_ids, derive_duration, first_per_key


def artist_names(raw: DataFrame) -> DataFrame:
    """Distinct stripped, non-blank artist names over all staged lines."""
    return (
        raw.select(F.explode(artist_tokens("artists")).alias("token"))
        .select(strip_spaces("token").alias("name"))
        .where(F.col("name") != "")
        .distinct()
    )


def new_artists(cat: Catalog, raw: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, int]:
    """Artists not yet stored, numbered in binary name order, and the last id issued."""
    new = artist_names(raw).join(cat.artists.select("name"), "name", "left_anti")
    numbered, last = assign_ids(new, ["name"], "artist_id", start=cat.last_id("artists"))
    rows = numbered.select(
        "artist_id",
        "name",
        F.lit(None).cast("string").alias("country"),
        F.lit(as_of).cast("timestamp").alias("created_at"),
    )
    return rows, last


def album_pairs(raw: DataFrame) -> DataFrame:
    """Distinct (album title, primary artist name) over staged lines with a primary."""
    return (
        raw.select(F.col("album_name").alias("title"), primary_artist("artists").alias("primary_artist"))
        .where(F.col("primary_artist") != "")
        .distinct()
    )


def _artist_ids(cat: Catalog, name_col: str, id_col: str) -> DataFrame:
    return cat.artists.select(F.col("name").alias(name_col), F.col("artist_id").alias(id_col))


def new_albums(cat: Catalog, raw: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, int]:
    """(title, first-billed artist) albums not yet stored, numbered by (title, artist id), and the last id issued."""
    pairs = album_pairs(raw).join(_artist_ids(cat, "primary_artist", "primary_artist_id"), "primary_artist")
    new = pairs.select("title", "primary_artist_id").join(
        cat.albums.select("title", "primary_artist_id"), ["title", "primary_artist_id"], "left_anti"
    )
    numbered, last = assign_ids(new, ["title", "primary_artist_id"], "album_id", start=cat.last_id("albums"))
    rows = numbered.select(
        "album_id",
        "title",
        "primary_artist_id",
        F.lit(None).cast("int").alias("release_year"),
        F.lit(as_of).cast("timestamp").alias("created_at"),
    )
    return rows, last


def song_winners(raw: DataFrame) -> DataFrame:
    """Per track_id, the staged line with the lowest source_row that has a first-billed artist.

    A line whose first artist token is blank can never win, so a later line
    of the same track may.
    """
    candidates = raw.withColumn("primary_artist", primary_artist("artists")).where(F.col("primary_artist") != "")
    return first_per_key(candidates, ["track_id"], ["source_row"])


def albums_without_songs(raw: DataFrame) -> DataFrame:
    """Albums that only losing listings created: (title, primary_artist) of no winning line."""
    held = song_winners(raw).select(F.col("album_name").alias("title"), "primary_artist")
    return album_pairs(raw).join(held, ["title", "primary_artist"], "left_anti")


_SONG_FEATURES = [
    "popularity",
    "duration_ms",
    "duration_seconds",
    "explicit",
    "danceability",
    "energy",
    "track_key",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "time_signature",
]


def new_songs(cat: Catalog, raw: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, int]:
    """One song per new track_id from its winning line, numbered by track_id, and the last id issued."""
    winners = song_winners(raw).join(cat.songs.select("track_id"), "track_id", "left_anti")
    albums = cat.albums.select(
        F.col("album_id"), F.col("title").alias("album_name"), "primary_artist_id"
    )
    resolved = winners.join(_artist_ids(cat, "primary_artist", "primary_artist_id"), "primary_artist").join(
        albums, ["album_name", "primary_artist_id"]
    )
    numbered, last = assign_ids(resolved, ["track_id"], "song_id", start=cat.last_id("songs"))
    rows = derive_duration(numbered).select(
        "song_id",
        "track_id",
        "album_id",
        F.col("track_name").alias("title"),
        *[c for c in _SONG_FEATURES],
        F.col("track_genre").alias("genre"),
        F.lit(as_of).cast("timestamp").alias("created_at"),
    )
    return rows, last


def credit_positions(raw: DataFrame) -> DataFrame:
    """(track_id, artist, billing_order): each artist's first position over a track's lines.

    Tokens are numbered from 1 before blanks drop out, so orders can have gaps;
    the lowest (source_row, position) naming the artist wins.
    """
    tokens = raw.select(
        "track_id", "source_row", F.posexplode(artist_tokens("artists")).alias("pos", "token")
    ).select(
        "track_id",
        "source_row",
        (F.col("pos") + 1).alias("position"),
        strip_spaces("token").alias("artist"),
    ).where(F.col("artist") != "")
    return tokens.groupBy("track_id", "artist").agg(
        F.min(F.struct("source_row", "position")).alias("_first")
    ).select("track_id", "artist", F.col("_first.position").cast("smallint").alias("billing_order"))


def new_credits(cat: Catalog, raw: DataFrame) -> DataFrame:
    """Credits (song, artist, billing_order) not yet stored, for staged lines of known songs."""
    positions = credit_positions(raw)
    resolved = positions.join(cat.songs.select("track_id", "song_id"), "track_id").join(
        _artist_ids(cat, "artist", "artist_id"), "artist"
    )
    return resolved.select("song_id", "artist_id", "billing_order").join(
        cat.song_artists.select("song_id", "artist_id"), ["song_id", "artist_id"], "left_anti"
    )
