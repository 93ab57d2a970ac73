"""Declared schemas of the catalog tables and of the inputs the jobs receive.

Every table is stored as Parquet and always read back with these schemas, so a
file written by another tool cannot silently change a type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 columns of the track feed, in file order.  The CSV reader binds by
# position, so this order is part of the format.
FEED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("source_row", T.LongType()),
    ("track_id", T.StringType()),
    ("artists", T.StringType()),
    ("album_name", T.StringType()),
    ("track_name", T.StringType()),
    ("popularity", T.ShortType()),
    ("duration_ms", T.IntegerType()),
    ("explicit", T.BooleanType()),
    ("danceability", T.DoubleType()),
    ("energy", T.DoubleType()),
    ("track_key", T.ShortType()),
    ("loudness", T.DoubleType()),
    ("mode", T.ShortType()),
    ("speechiness", T.DoubleType()),
    ("acousticness", T.DoubleType()),
    ("instrumentalness", T.DoubleType()),
    ("liveness", T.DoubleType()),
    ("valence", T.DoubleType()),
    ("tempo", T.DoubleType()),
    ("time_signature", T.ShortType()),
    ("track_genre", T.StringType()),
]

FEED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEED_COLUMNS])

# The five text columns that cleaning strips of ASCII spaces.
FEED_TEXT_COLUMNS = ["track_id", "artists", "album_name", "track_name", "track_genre"]

# The seven audio features that must lie in 0..1.
UNIT_FEATURES = [
    "danceability",
    "energy",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
]


def _struct(fields: list[tuple[str, T.DataType, bool]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


# raw_tracks: the cleaned staging table, one row per clean feed line.
RAW_TRACKS = FEED_SCHEMA

ARTISTS = _struct(
    [
        ("artist_id", T.LongType(), False),
        ("name", T.StringType(), False),
        ("country", T.StringType(), True),
        ("created_at", T.TimestampType(), False),
    ]
)

ALBUMS = _struct(
    [
        ("album_id", T.LongType(), False),
        ("title", T.StringType(), False),
        ("primary_artist_id", T.LongType(), False),
        ("release_year", T.IntegerType(), True),
        ("created_at", T.TimestampType(), False),
    ]
)

SONGS = _struct(
    [
        ("song_id", T.LongType(), False),
        ("track_id", T.StringType(), False),
        ("album_id", T.LongType(), False),
        ("title", T.StringType(), False),
        ("popularity", T.ShortType(), False),
        ("duration_ms", T.IntegerType(), False),
        ("duration_seconds", T.DecimalType(10, 3), False),
        ("explicit", T.BooleanType(), False),
        ("danceability", T.DoubleType(), False),
        ("energy", T.DoubleType(), False),
        ("track_key", T.ShortType(), False),
        ("loudness", T.DoubleType(), False),
        ("mode", T.ShortType(), False),
        ("speechiness", T.DoubleType(), False),
        ("acousticness", T.DoubleType(), False),
        ("instrumentalness", T.DoubleType(), False),
        ("liveness", T.DoubleType(), False),
        ("valence", T.DoubleType(), False),
        ("tempo", T.DoubleType(), False),
        ("time_signature", T.ShortType(), False),
        ("genre", T.StringType(), False),
        ("created_at", T.TimestampType(), False),
    ]
)

SONG_ARTISTS = _struct(
    [
        ("song_id", T.LongType(), False),
        ("artist_id", T.LongType(), False),
        ("billing_order", T.ShortType(), False),
    ]
)

APP_USERS = _struct(
    [
        ("user_id", T.LongType(), False),
        ("username", T.StringType(), False),
        ("email", T.StringType(), False),
        ("password_hash", T.StringType(), False),
        ("created_at", T.TimestampType(), False),
    ]
)

PLAYLISTS = _struct(
    [
        ("playlist_id", T.LongType(), False),
        ("user_id", T.LongType(), False),
        ("name", T.StringType(), False),
        ("created_date", T.DateType(), False),
        ("updated_at", T.TimestampType(), False),
    ]
)

# Memberships name their track by feed track_id: song ids only exist after a
# load, and a membership may name a track that never became a song.
PLAYLIST_SONGS = _struct(
    [
        ("playlist_id", T.LongType(), False),
        ("track_id", T.StringType(), False),
        ("date_added", T.TimestampType(), False),
    ]
)

API_REQUESTS = _struct(
    [
        ("seq", T.LongType(), False),
        ("batch_no", T.IntegerType(), False),
        ("received_at", T.TimestampType(), False),
        ("requested_at", T.TimestampType(), False),
        ("op", T.StringType(), False),
        ("user_id", T.LongType(), True),
        ("username", T.StringType(), True),
        ("email", T.StringType(), True),
        ("password_hash", T.StringType(), True),
        ("playlist_id", T.LongType(), True),
        ("playlist_name", T.StringType(), True),
        ("track_id", T.StringType(), True),
        ("genre", T.StringType(), True),
    ]
)

# Last surrogate key issued per table; identity values are never reissued.
NEXT_IDS = _struct(
    [
        ("table_name", T.StringType(), False),
        ("last_id", T.LongType(), False),
    ]
)

CATALOG_TABLES: dict[str, T.StructType] = {
    "raw_tracks": RAW_TRACKS,
    "artists": ARTISTS,
    "albums": ALBUMS,
    "songs": SONGS,
    "song_artists": SONG_ARTISTS,
    "app_users": APP_USERS,
    "playlists": PLAYLISTS,
    "playlist_songs": PLAYLIST_SONGS,
}

INPUT_TABLES: dict[str, T.StructType] = {
    "track_feed": FEED_SCHEMA,
    "track_feed_update": FEED_SCHEMA,
    "app_users": APP_USERS,
    "playlists": PLAYLISTS,
    "playlist_songs": PLAYLIST_SONGS,
    "api_requests": API_REQUESTS,
}

# Tables that own an identity column, with that column.
ID_COLUMNS = {
    "app_users": "user_id",
    "artists": "artist_id",
    "albums": "album_id",
    "songs": "song_id",
    "playlists": "playlist_id",
}
