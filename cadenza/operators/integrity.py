"""Keys, value rules and references across the catalog tables.

Parquet tables do not enforce NOT NULL, CHECK, UNIQUE or FOREIGN KEY clauses,
so each rule is a whole-table job that returns its violations.  An empty
result means the rule holds.  Each check scans a table once for all of its
columns, and finds repeated keys by aggregation (combined map-side).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza import schema as S
from cadenza.catalog import Catalog
from cadenza.functions.rules import song_rules
from cadenza.functions.text import rstrip_spaces

# Row key of each table: its primary key columns, joined by "/" as text.
ROW_KEYS = {
    "raw_tracks": ["source_row"],
    "artists": ["artist_id"],
    "albums": ["album_id"],
    "songs": ["song_id"],
    "song_artists": ["song_id", "artist_id"],
    "app_users": ["user_id"],
    "playlists": ["playlist_id"],
    "playlist_songs": ["playlist_id", "track_id"],
}

# Primary and unique keys per table.
UNIQUE_KEYS = {
    "raw_tracks": [["source_row"]],
    "artists": [["artist_id"], ["name"]],
    "albums": [["album_id"], ["title", "primary_artist_id"]],
    "songs": [["song_id"], ["track_id"]],
    "song_artists": [["song_id", "artist_id"]],
    "app_users": [["user_id"], ["username"], ["email"]],
    "playlists": [["playlist_id"], ["user_id", "name"]],
    "playlist_songs": [["playlist_id", "track_id"]],
}

# Character limits of bounded text columns.
LENGTH_LIMITS = {
    ("app_users", "username"): 50,
    ("app_users", "email"): 255,
    ("app_users", "password_hash"): 255,
    ("playlists", "name"): 120,
    ("songs", "genre"): 100,
    ("songs", "track_id"): 64,
    ("artists", "country"): 100,
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("albums", "primary_artist_id", "artists", "artist_id"),
    ("songs", "album_id", "albums", "album_id"),
    ("song_artists", "song_id", "songs", "song_id"),
    ("song_artists", "artist_id", "artists", "artist_id"),
    ("playlists", "user_id", "app_users", "user_id"),
    ("playlist_songs", "playlist_id", "playlists", "playlist_id"),
    ("playlist_songs", "track_id", "songs", "track_id"),
]

# Columns that may be null.
NULLABLE = {("artists", "country"), ("albums", "release_year")}


def row_key(table: str) -> Column:
    return F.concat_ws("/", *[F.col(c).cast("string") for c in ROW_KEYS[table]])


def _explode_rules(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per (row, broken rule), from a single scan of ``df``."""
    flagged = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules]))
    return (
        df.select(row_key(table).alias("row_key"), flagged.alias("_broken"))
        .where(F.size("_broken") > 0)
        .select(F.lit(table).alias("table_name"), F.explode("_broken").alias("rule"), "row_key")
    )


def _empty(df_like: DataFrame, schema: str) -> DataFrame:
    return df_like.sparkSession.createDataFrame([], schema)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls in required columns: (table_name, rule = 'not_null:<column>', row_key)."""
    parts = []
    for table, df in tables.items():
        rules = [
            (f"not_null:{f.name}", F.col(f.name).isNull())
            for f in S.CATALOG_TABLES[table].fields
            if (table, f.name) not in NULLABLE
        ]
        parts.append(_explode_rules(df, table, rules))
    return reduce(DataFrame.unionByName, parts)


def check_domains(cat: Catalog, as_of: dt.datetime) -> DataFrame:
    """Songs outside their value ranges, credits with billing_order <= 0, implausible release years."""
    song = _explode_rules(cat.songs, "songs", [(f"domain:{n}", ~rule) for n, rule in song_rules()])
    credit = _explode_rules(
        cat.song_artists, "song_artists", [("domain:billing_order", ~(F.col("billing_order") > 0))]
    )
    max_year = as_of.year + 1
    year = F.col("release_year")
    album = _explode_rules(
        cat.albums,
        "albums",
        [("domain:release_year", year.isNotNull() & ((year < 1900) | (year > max_year)))],
    )
    return song.unionByName(credit).unionByName(album)


def check_lengths(tables: dict[str, DataFrame]) -> DataFrame:
    """Text longer than its limit (trailing spaces beyond it ignored): (table_name, column_name, row_key)."""
    parts = []
    for table, df in tables.items():
        rules = [
            (column, F.char_length(rstrip_spaces(column)) > limit)
            for (t, column), limit in LENGTH_LIMITS.items()
            if t == table
        ]
        if rules:
            parts.append(_explode_rules(df, table, rules).withColumnRenamed("rule", "column_name"))
    return reduce(DataFrame.unionByName, parts)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows: (table_name, key_name, key_value, n)."""
    parts = []
    for table, df in tables.items():
        for key in UNIQUE_KEYS[table]:
            key_value = F.concat_ws("/", *[F.col(c).cast("string") for c in key])
            parts.append(
                df.groupBy(*key)
                .agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1)
                .select(
                    F.lit(table).alias("table_name"),
                    F.lit("/".join(key)).alias("key_name"),
                    key_value.alias("key_value"),
                    "n",
                )
            )
    return reduce(DataFrame.unionByName, parts)


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose parent is missing: (table_name, fk, row_key)."""
    parts = []
    for child, column, parent, parent_column in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        parents = tables[parent].select(F.col(parent_column).alias(column))
        parts.append(
            tables[child]
            .join(parents, column, "left_anti")
            .select(F.lit(child).alias("table_name"), F.lit(column).alias("fk"), row_key(child).alias("row_key"))
        )
    return reduce(DataFrame.unionByName, parts)


def validate_catalog(
    cat: Catalog, as_of: dt.datetime, tables: list[str] | None = None
) -> DataFrame:
    """Every violation of every rule: (check_name, table_name, rule, row_key).

    ``tables`` limits the checks to those tables (a load checks only the
    tables it writes).  The catalog is valid exactly when this is empty.
    """
    names = tables or list(S.CATALOG_TABLES)
    frames = {n: cat.table(n) for n in names}
    out = [
        check_not_null(frames).select(F.lit("check_not_null").alias("check_name"), "table_name", "rule", "row_key"),
        check_unique(frames).select(
            F.lit("check_unique").alias("check_name"), "table_name", F.col("key_name").alias("rule"),
            F.col("key_value").alias("row_key"),
        ),
        check_references(frames).select(
            F.lit("check_references").alias("check_name"), "table_name", F.col("fk").alias("rule"), "row_key"
        ),
    ]
    if any(t in names for t, _ in LENGTH_LIMITS):
        out.append(
            check_lengths(frames).select(
                F.lit("check_lengths").alias("check_name"), "table_name", F.col("column_name").alias("rule"),
                "row_key",
            )
        )
    if {"songs", "song_artists", "albums"} <= set(names):
        out.append(check_domains(cat, as_of).select(F.lit("check_domains").alias("check_name"), "table_name", "rule", "row_key"))
    return reduce(DataFrame.unionByName, out)


def breaks_row_rule(table: str, as_of: dt.datetime) -> Column:
    """Whether a row breaks a rule that it alone decides: a null, a text over its limit or a value out of range."""
    broken = [F.col(f.name).isNull() for f in S.CATALOG_TABLES[table].fields if (table, f.name) not in NULLABLE]
    broken += [F.char_length(rstrip_spaces(column)) > limit for (t, column), limit in LENGTH_LIMITS.items() if t == table]
    if table == "songs":
        broken += [~rule for _, rule in song_rules()]
    elif table == "song_artists":
        broken.append(F.col("billing_order") <= 0)
    elif table == "albums":
        broken.append((F.col("release_year") < 1900) | (F.col("release_year") > as_of.year + 1))
    return reduce(lambda a, b: a | b, [F.coalesce(b, F.lit(False)) for b in broken])


def check_added_keys(base: Catalog, added: dict[str, DataFrame]) -> DataFrame:
    """Repeated keys and missing parents among rows added to ``base``: (check_name, table_name, rule, row_key).

    Of the stored rows only key columns are read.
    """
    parts = [
        check_unique(added).select(
            F.lit("check_unique").alias("check_name"), "table_name", F.col("key_name").alias("rule"), F.col("key_value").alias("row_key")
        )
    ]
    for table, rows in added.items():
        for key in UNIQUE_KEYS[table]:
            taken = rows.join(base.table(table).select(*key), key, "left_semi")
            parts.append(
                taken.select(
                    F.lit("check_unique").alias("check_name"), F.lit(table).alias("table_name"),
                    F.lit("/".join(key)).alias("rule"), F.concat_ws("/", *[F.col(c).cast("string") for c in key]).alias("row_key"),
                )
            )
    for child, column, parent, parent_column in FOREIGN_KEYS:
        if child in added:
            parents = base.table(parent).select(F.col(parent_column).alias(column))
            if parent in added:
                parents = parents.union(added[parent].select(parent_column))
            parts.append(
                added[child].join(parents, column, "left_anti").select(
                    F.lit("check_references").alias("check_name"), F.lit(child).alias("table_name"),
                    F.lit(column).alias("rule"), row_key(child).alias("row_key"),
                )
            )
    return reduce(DataFrame.unionByName, parts)


def cascade_delete_users(cat: Catalog, user_ids: DataFrame) -> Catalog:
    """Delete users, their playlists and those playlists' memberships (ON DELETE CASCADE)."""
    ids = user_ids.select("user_id").distinct()
    gone_playlists = cat.playlists.join(ids, "user_id", "left_semi").select("playlist_id")
    return cascade_delete_playlists(
        cat.replace(app_users=cat.app_users.join(ids, "user_id", "left_anti")), gone_playlists
    )


def cascade_delete_playlists(cat: Catalog, playlist_ids: DataFrame) -> Catalog:
    """Delete playlists and their memberships."""
    ids = playlist_ids.select("playlist_id").distinct()
    return cat.replace(
        playlists=cat.playlists.join(ids, "playlist_id", "left_anti"),
        playlist_songs=cat.playlist_songs.join(ids, "playlist_id", "left_anti"),
    )


def cascade_delete_songs(cat: Catalog, song_ids: DataFrame) -> Catalog:
    """Delete songs with their credits and memberships."""
    ids = song_ids.select("song_id").distinct()
    tracks = cat.songs.join(ids, "song_id", "left_semi").select("track_id")
    return cat.replace(
        songs=cat.songs.join(ids, "song_id", "left_anti"),
        song_artists=cat.song_artists.join(ids, "song_id", "left_anti"),
        playlist_songs=cat.playlist_songs.join(tracks, "track_id", "left_anti"),
    )


def restrict_delete(cat: Catalog, artist_ids: DataFrame, album_ids: DataFrame) -> tuple[Catalog, DataFrame]:
    """Delete artists and albums unless a child still refers to them (ON DELETE RESTRICT).

    Returns the catalog without the unblocked rows and the blocked requests
    as (kind, id).
    """
    a_ids = artist_ids.select("artist_id").distinct()
    referenced_artists = cat.albums.select(F.col("primary_artist_id").alias("artist_id")).unionByName(
        cat.song_artists.select("artist_id")
    ).distinct()  # combined before the shuffle, so an artist with very many credits is one row of the join
    blocked_artists = a_ids.join(referenced_artists, "artist_id", "left_semi")
    b_ids = album_ids.select("album_id").distinct()
    blocked_albums = b_ids.join(cat.songs.select("album_id").distinct(), "album_id", "left_semi")
    deleted_artists = a_ids.join(blocked_artists, "artist_id", "left_anti")
    deleted_albums = b_ids.join(blocked_albums, "album_id", "left_anti")
    out = cat.replace(
        artists=cat.artists.join(deleted_artists, "artist_id", "left_anti"),
        albums=cat.albums.join(deleted_albums, "album_id", "left_anti"),
    )
    blocked = blocked_artists.select(F.lit("artist").alias("kind"), F.col("artist_id").alias("id")).unionByName(
        blocked_albums.select(F.lit("album").alias("kind"), F.col("album_id").alias("id"))
    )
    return out, blocked


def cascade_rekey(cat: Catalog, table: str, mapping: DataFrame) -> Catalog:
    """Change parent keys by ``mapping(old, new)`` and carry them into every child (ON UPDATE CASCADE)."""
    key = S.ID_COLUMNS.get(table) or ROW_KEYS[table][0]
    m = mapping.select(F.col("old").alias("_old"), F.col("new").alias("_new"))

    def rekey(df: DataFrame, column: str) -> DataFrame:
        cols = df.columns
        joined = df.join(m, F.col(column) == F.col("_old"), "left")
        return joined.select(
            *[F.coalesce(F.col("_new"), F.col(c)).alias(c) if c == column else F.col(c) for c in cols]
        )

    changes = {table: rekey(cat.table(table), key)}
    for child, column, parent, parent_column in FOREIGN_KEYS:
        if parent == table and parent_column == key:
            source = changes.get(child, cat.table(child))
            changes[child] = rekey(source, column)
    return cat.replace(**changes)
