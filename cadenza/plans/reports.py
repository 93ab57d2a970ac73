"""Catalog and playlist queries: browsing, search, summaries and top-k reports.

Every function takes a :class:`~cadenza.catalog.Catalog` and returns a lazy
DataFrame.  Top-k reports cut to k rows before building credit strings, so the
ordered string aggregation runs on k songs instead of the whole catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.catalog import Catalog
from cadenza.functions.aggregates import exact_mean_2dp, ordered_names
from cadenza.functions.text import like_pattern


def credit_names(cat: Catalog) -> DataFrame:
    """(song_id, billing_order, name) for every credit."""
    return cat.song_artists.join(cat.artists.select("artist_id", "name"), "artist_id").select(
        "song_id", "billing_order", "name"
    )


def credit_strings(cat: Catalog, songs: DataFrame | None = None) -> DataFrame:
    """(song_id, artists): credited names joined by ', ' by billing order, then name.

    With ``songs`` (a frame holding ``song_id``) only those songs' credits are built.
    """
    credits = credit_names(cat)
    if songs is not None:
        credits = credits.join(songs.select("song_id").distinct(), "song_id", "left_semi")
    return credits.groupBy("song_id").agg(ordered_names("billing_order", "name").alias("artists"))


def album_titles(cat: Catalog, alias: str = "album_name") -> DataFrame:
    return cat.albums.select("album_id", F.col("title").alias(alias))


def catalog_memberships(cat: Catalog, playlists: DataFrame | None = None, song_columns: tuple[str, ...] = ()) -> DataFrame:
    """Memberships whose track is a song of the catalog, with the song id and ``song_columns``.

    With ``playlists`` (one row per ``playlist_id``) only theirs, picked before any song is
    joined and with the other columns of ``playlists``.
    """
    members = cat.playlist_songs if playlists is None else cat.playlist_songs.join(playlists, "playlist_id")
    return members.join(cat.songs.select("track_id", "song_id", *song_columns), "track_id")


def browse_catalog(cat: Catalog, limit: int = 25) -> DataFrame:
    """The most popular credited songs with album and ordered credit string.

    Order: popularity descending, title, track_id.  Uncredited songs never appear.
    """
    credited = cat.songs.join(cat.song_artists.select("song_id"), "song_id", "left_semi")
    top = credited.select(
        "song_id", "track_id", "title", "album_id", "genre", "popularity", "duration_seconds"
    ).orderBy(F.desc("popularity"), "title", "track_id").limit(limit)
    # The k rows are used once: joined to their credits and aggregated, so the
    # top-k is not computed a second time to filter the credits.
    with_credits = top.join(credit_names(cat), "song_id").groupBy(*top.columns).agg(
        ordered_names("billing_order", "name").alias("artists")
    )
    return (
        with_credits.join(album_titles(cat), "album_id")
        .select(
            "track_id",
            F.col("title").alias("track_name"),
            "artists",
            "album_name",
            "genre",
            "popularity",
            "duration_seconds",
        )
        .orderBy(F.desc("popularity"), "track_name", "track_id")
    )


def songs_by_artist(cat: Catalog, pattern: str) -> DataFrame:
    """One row per (song, credited artist whose name matches ``pattern`` case-insensitively).

    ``pattern`` is in LIKE syntax and matched against the whole name.
    """
    artists = cat.artists.where(F.col("name").ilike(like_pattern(pattern))).select(
        "artist_id", F.col("name").alias("artist_name")
    )
    return (
        cat.song_artists.join(artists, "artist_id")
        .join(cat.songs, "song_id")
        .join(album_titles(cat), "album_id")
        .select(
            "artist_name",
            "album_name",
            F.col("title").alias("track_name"),
            "track_id",
            "genre",
            "popularity",
        )
        .orderBy(F.desc("popularity"), "track_name", "track_id", "artist_name")
    )


def album_tracks(cat: Catalog, title: str) -> DataFrame:
    """Songs of every album titled exactly ``title``, whatever its artist."""
    albums = cat.albums.where(F.col("title") == F.lit(title)).select("album_id", F.col("title").alias("album_name"))
    return (
        cat.songs.join(albums, "album_id")
        .select(
            "album_name",
            F.col("title").alias("track_name"),
            "track_id",
            "duration_seconds",
            "explicit",
            "genre",
        )
        .orderBy("track_name", "track_id")
    )


def song_counts(cat: Catalog, playlists: DataFrame | None = None) -> DataFrame:
    """(playlist_id, song_count) over memberships, of ``playlists`` if given, whose track is a song."""
    return catalog_memberships(cat, playlists).groupBy("playlist_id").agg(F.count(F.lit(1)).alias("song_count"))


def playlist_summary(cat: Catalog) -> DataFrame:
    """Every playlist whose owner exists, with owner name and song count (0 when empty)."""
    owners = cat.app_users.select("user_id", F.col("username").alias("owner"))
    return (
        cat.playlists.join(owners, "user_id")
        .join(song_counts(cat), "playlist_id", "left")
        .select(
            "playlist_id",
            F.col("name").alias("playlist_name"),
            "owner",
            "created_date",
            F.coalesce("song_count", F.lit(0)).cast("bigint").alias("song_count"),
        )
        .orderBy(F.desc("created_date"), "playlist_name", "playlist_id")
    )


def playlist_contents(cat: Catalog, name: str) -> DataFrame:
    """Credited songs of every playlist named exactly ``name``, with owner and date added."""
    owners = cat.app_users.select("user_id", F.col("username").alias("owner"))
    playlists = cat.playlists.where(F.col("name") == F.lit(name)).join(owners, "user_id").select(
        "playlist_id", F.col("name").alias("playlist_name"), "owner"
    )
    members = catalog_memberships(cat, playlists, ("title", "genre", "popularity"))
    return (
        members.join(credit_strings(cat, members), "song_id")
        .select(
            "playlist_name",
            "owner",
            F.col("title").alias("track_name"),
            "track_id",
            "artists",
            "genre",
            "popularity",
            "date_added",
        )
        .orderBy(F.desc("date_added"), F.desc("popularity"), "owner", "track_id")
    )


def genre_stats(cat: Catalog, limit: int = 15) -> DataFrame:
    """The genres with the most songs, with exact mean popularity rounded half up to 2 places."""
    return (
        cat.songs.groupBy("genre")
        .agg(F.count(F.lit(1)).alias("song_count"), F.sum("popularity").alias("_total"))
        .select(
            "genre",
            "song_count",
            exact_mean_2dp(F.col("_total"), F.col("song_count")).alias("average_popularity"),
        )
        .orderBy(F.desc("song_count"), F.desc("average_popularity"), "genre")
        .limit(limit)
    )


def prolific_artists(cat: Catalog, limit: int = 20) -> DataFrame:
    """The artists with the most song credits, at any billing position."""
    counts = cat.song_artists.groupBy("artist_id").agg(F.count(F.lit(1)).alias("track_count"))
    return (
        counts.join(cat.artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id")
        .select("artist_name", "track_count")
        .orderBy(F.desc("track_count"), "artist_name")
        .limit(limit)
    )


def search_songs(
    cat: Catalog,
    search: str = "",
    genre: str = "",
    limit: int = 20,
    offset: int = 0,
) -> DataFrame:
    """Songs whose title or a credited artist contains ``search``, in ``genre``, paged.

    An empty argument disables its filter.  ``%`` and ``_`` in the term stay
    wildcards; matching ignores case.  A (song, credit) pair passes when the
    title or that credit's artist matches, and ``artists`` lists only the
    passing credits (null when none), so an artist-only match shows just the
    matching artists.  Uncredited songs can match on title.
    """
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must not be negative")
    shown = ["song_id", "track_id", "title", "album_id", "genre", "popularity", "duration_ms", "explicit",
             "danceability", "energy", "valence", "tempo"]
    songs = cat.songs.select(*shown)
    if genre:
        songs = songs.where(F.col("genre") == F.lit(genre))
    pairs = songs.join(credit_names(cat), "song_id", "left")
    if search:
        pattern = like_pattern(f"%{search}%")
        pairs = pairs.where(F.col("title").ilike(pattern) | F.col("name").ilike(pattern))
    # One row per passing song, its columns carried through the aggregation so
    # the matches are computed once.
    passing = pairs.groupBy(*shown).agg(ordered_names("billing_order", "name").alias("artists"))
    page = passing.orderBy(F.desc("popularity"), "track_id").offset(offset).limit(limit)
    return (
        page.join(album_titles(cat, "album"), "album_id")
        .select(
            "track_id",
            "title",
            "genre",
            "popularity",
            "duration_ms",
            "explicit",
            "danceability",
            "energy",
            "valence",
            "tempo",
            "album",
            "artists",
        )
        .orderBy(F.desc("popularity"), "track_id")
    )


def list_genres(cat: Catalog) -> DataFrame:
    """All distinct song genres, in binary order."""
    return cat.songs.select("genre").distinct().orderBy("genre")


def list_users(cat: Catalog) -> DataFrame:
    """All users without their password hash, ordered by username."""
    return cat.app_users.select("user_id", "username", "email", "created_at").orderBy("username", "user_id")


def user_playlists(cat: Catalog, user_ids: DataFrame) -> DataFrame:
    """The playlists of the users in ``user_ids`` (one ``user_id`` column), with song counts.

    Order: updated_at descending, playlist_id.  An unknown id gives no rows.
    """
    ids = user_ids.select("user_id").distinct()
    mine = cat.playlists.join(ids, "user_id")
    return (
        mine.join(song_counts(cat, mine.select("playlist_id")), "playlist_id", "left")
        .select(
            "playlist_id",
            "name",
            "created_date",
            "updated_at",
            F.coalesce("song_count", F.lit(0)).cast("int").alias("song_count"),
        )
        .orderBy(F.desc("updated_at"), "playlist_id")
    )


def playlist_tracks(cat: Catalog, playlist_ids: DataFrame) -> DataFrame:
    """Songs of the playlists in ``playlist_ids`` with album, credits (null when none) and date added."""
    ids = playlist_ids.select("playlist_id").distinct()
    shown = ("album_id", "title", "genre", "popularity", "duration_ms", "explicit", "energy", "danceability")
    members = catalog_memberships(cat, ids, shown)
    return (
        members.join(credit_strings(cat, members), "song_id", "left")
        .join(album_titles(cat, "album"), "album_id")
        .select(
            "track_id",
            "title",
            "genre",
            "popularity",
            "duration_ms",
            "explicit",
            "energy",
            "danceability",
            "album",
            "artists",
            "date_added",
        )
        .orderBy(F.desc("date_added"), "track_id")
    )


def smallest_owner(cat: Catalog) -> DataFrame:
    """One-row frame: the smallest user_id that owns a playlist."""
    return cat.playlists.agg(F.min("user_id").alias("user_id")).where(F.col("user_id").isNotNull())


def fullest_playlist(cat: Catalog) -> DataFrame:
    """One-row frame: the playlist with the most memberships, ties to the smallest id."""
    return (
        cat.playlist_songs.groupBy("playlist_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "playlist_id")
        .limit(1)
        .select("playlist_id")
    )
