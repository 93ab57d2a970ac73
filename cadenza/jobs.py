"""Runnable jobs: each takes a session and the folder holding the input tables.

The input folder holds ``track_feed``, ``track_feed_update``, ``app_users``,
``playlists``, ``playlist_songs`` and ``api_requests`` as Parquet.  Each job
reads what it needs, runs one operator or query of the library with the
parameters named in its docstring, and returns a lazy DataFrame.  Jobs that
need the loaded catalog share one load per session (see
:func:`cadenza.plans.load.loaded_catalog`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza import schema as S
from cadenza.catalog import TABLE_NAMES, empty_catalog
from cadenza.operators import changes as CH
from cadenza.operators import integrity as I
from cadenza.operators import merging as M
from cadenza.operators import normalize as N
from cadenza.operators import seed as SD
from cadenza.operators.cleaning import clean_tracks as clean_feed
from cadenza.operators.cleaning import quarantine_feed_rows as quarantine_feed
from cadenza.operators.keys import apply_defaults as fill_defaults
from cadenza.operators.keys import assign_ids as number_rows
from cadenza.operators.keys import derive_duration as duration_seconds
from cadenza.operators.keys import insert_if_absent as insert_absent
from cadenza.plans import analytics as A
from cadenza.plans import batches as B
from cadenza.plans import change_log as CL
from cadenza.plans import drift as D
from cadenza.plans import learning as ML
from cadenza.plans import listening as LI
from cadenza.plans import similarity as SIM
from cadenza.plans import reports as R
from cadenza.plans import seeding as SG
from cadenza.plans import user_export as UX
from cadenza.plans import versions as V
from cadenza.plans.load import (
    DEFAULT_CLOCK,
    USER_TABLES,
    feed_load_errors,
    loaded_catalog,
    materialize,
    publish_if_valid,
    song_summary,
    table_versions,
    user_catalog,
)
from cadenza.session import configure, scratch_path
from cadenza.streaming import feed_stream as FS
from cadenza.streaming import request_stream as RS
from cadenza.sources.feed import read_feed, read_table
from cadenza.sources import store

CLOCK = DEFAULT_CLOCK


def _catalog(spark: SparkSession, tables_dir: str):
    return loaded_catalog(spark, tables_dir, as_of=CLOCK)


def _clean(spark: SparkSession, tables_dir: str, name: str = "track_feed") -> DataFrame:
    configure(spark)
    return clean_feed(read_feed(spark, tables_dir, name))


# ---------------------------------------------------------------- load steps


def load_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load track_feed into a catalog; one row per song with its album, primary artist and credit count."""
    return song_summary(_catalog(spark, tables_dir))


def clean_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging table: clean lines of track_feed with five text columns stripped."""
    return _clean(spark, tables_dir)


def quarantine_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the lines of track_feed that cleaning drops, with the first rule each breaks, in a table of their own."""
    configure(spark)
    path = scratch_path(spark, "quarantine")
    quarantine_feed(read_feed(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def check_feed_load_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What would make loading track_feed fail (empty when it can load)."""
    return feed_load_errors(_clean(spark, tables_dir))


def extract_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists credited on clean lines of track_feed, numbered in name order."""
    numbered, _ = number_rows(N.artist_names(_clean(spark, tables_dir)), ["name"], "artist_id")
    return numbered.select("artist_id", "name", F.lit(None).cast("string").alias("country"))


def extract_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Albums of clean lines as (title, primary artist name), those of losing listings included."""
    return N.album_pairs(_clean(spark, tables_dir)).select(
        "title", "primary_artist", F.lit(None).cast("int").alias("release_year")
    )


def dedupe_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One song per track_id with the clean line that won it and its song id."""
    numbered, _ = number_rows(N.song_winners(_clean(spark, tables_dir)), ["track_id"], "song_id")
    return duration_seconds(numbered).select(
        "song_id",
        "track_id",
        "source_row",
        F.col("track_name").alias("title"),
        F.col("album_name").alias("album_title"),
        "primary_artist",
        "popularity",
        "duration_ms",
        "duration_seconds",
        "energy",
        F.col("track_genre").alias("genre"),
    )


def link_song_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credits of every song over all its clean lines as (track_id, artist name, billing_order)."""
    clean = _clean(spark, tables_dir)
    return N.credit_positions(clean).join(N.song_winners(clean).select("track_id"), "track_id", "left_semi")


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids 1..n for the distinct track_ids of clean lines, in binary track_id order."""
    keys = _clean(spark, tables_dir).select("track_id").distinct()
    numbered, _ = number_rows(keys, ["track_id"], "id", start=0)
    return numbered.select("track_id", "id")


def derive_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration in seconds, exact to 3 places, for every clean line."""
    return duration_seconds(_clean(spark, tables_dir)).select("source_row", "duration_seconds")


def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add-song requests inserted into playlist_songs unless the pair is stored; first request wins."""
    configure(spark)
    target = read_table(spark, tables_dir, "playlist_songs")
    requests = read_table(spark, tables_dir, "api_requests").where(
        (F.col("op") == "add_song") & F.col("playlist_id").isNotNull() & F.col("track_id").isNotNull()
    )
    new = requests.select("playlist_id", "track_id", F.col("received_at").alias("date_added"), "seq")
    result, inserted = insert_absent(target, new, ["playlist_id", "track_id"], ["seq"])
    flagged = inserted.select("playlist_id", "track_id", F.lit(True).alias("inserted"))
    return result.join(flagged, ["playlist_id", "track_id"], "left").select(
        "playlist_id", "track_id", "date_added", F.coalesce("inserted", F.lit(False)).alias("inserted")
    )


def apply_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-insert the user tables and the credits with their defaulted columns omitted.

    One row per (table, filled column): the default each row got and how many rows.
    """
    configure(spark)
    cat = _catalog(spark, tables_dir)
    inputs = {
        "app_users": cat.app_users.drop("created_at"),
        "playlists": cat.playlists.drop("created_date", "updated_at"),
        "playlist_songs": cat.playlist_songs.drop("date_added"),
        "song_artists": cat.song_artists.drop("billing_order"),
    }
    parts = []
    for table, df in inputs.items():
        filled = fill_defaults(df, table, CLOCK)
        for col in [c for c in filled.columns if c not in df.columns]:
            parts.append(
                filled.groupBy(F.col(col).cast("string").alias("value"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "rows")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def replace_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging table after loading track_feed and then track_feed_update: the update's clean lines."""
    cat = loaded_catalog(spark, tables_dir, feeds=("track_feed", "track_feed_update"), as_of=CLOCK)
    return cat.raw_tracks.select("source_row", "track_id")


def reload_catalog_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs after loading track_feed and then track_feed_update; from_update marks new tracks."""
    first = _catalog(spark, tables_dir)
    both = loaded_catalog(spark, tables_dir, feeds=("track_feed", "track_feed_update"), as_of=CLOCK)
    old = first.songs.select("track_id", F.lit(False).alias("from_update"))
    return both.songs.join(old, "track_id", "left").select(
        "track_id", "popularity", "genre", F.coalesce("from_update", F.lit(True)).alias("from_update")
    )


def delivery_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each column's values in track_feed_update have shifted since track_feed, to check before loading."""
    configure(spark)
    return D.delivery_drift(*[read_feed(spark, tables_dir, name) for name in ("track_feed", "track_feed_update")])


# ------------------------------------------------------------------- reports


def browse_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 most popular credited songs."""
    return R.browse_catalog(_catalog(spark, tables_dir), 25)


def songs_by_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs credited to artists matching '%lumen%'."""
    return R.songs_by_artist(_catalog(spark, tables_dir), "%lumen%")


def album_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs of every album titled 'Greatest Hits'."""
    return R.album_tracks(_catalog(spark, tables_dir), "Greatest Hits")


def playlist_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every playlist with owner and song count."""
    return R.playlist_summary(_catalog(spark, tables_dir))


def playlist_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credited songs of every playlist named 'Top Tracks'."""
    return R.playlist_contents(_catalog(spark, tables_dir), "Top Tracks")


def genre_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 genres with the most songs."""
    return R.genre_stats(_catalog(spark, tables_dir), 15)


def prolific_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 artists with the most credits."""
    return R.prolific_artists(_catalog(spark, tables_dir), 20)


def search_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First page of songs matching 'glass' in genre 'rock'."""
    return R.search_songs(_catalog(spark, tables_dir), search="glass", genre="rock", limit=20, offset=0)


def list_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All distinct song genres."""
    return R.list_genres(_catalog(spark, tables_dir))


def list_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All users without password hashes."""
    configure(spark)
    return R.list_users(user_catalog(spark, tables_dir))


def user_playlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Playlists of the smallest user_id that owns one."""
    cat = _catalog(spark, tables_dir)
    return R.user_playlists(cat, R.smallest_owner(cat))


def playlist_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs of the playlist with the most memberships."""
    cat = _catalog(spark, tables_dir)
    return R.playlist_tracks(cat, R.fullest_playlist(cat))


# ----------------------------------------------------------------- integrity


def _user_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    cat = user_catalog(spark, tables_dir)
    return {n: cat.table(n) for n in ("app_users", "playlists", "playlist_songs")}


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls in required columns of the user tables as given."""
    configure(spark)
    return I.check_not_null(_user_tables(spark, tables_dir))


def check_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value-rule violations in the loaded catalog (empty after a correct load)."""
    return I.check_domains(_catalog(spark, tables_dir), CLOCK)


def check_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over-long text in users, playlists, loaded songs and artists."""
    cat = _catalog(spark, tables_dir)
    return I.check_lengths({n: cat.table(n) for n in ("app_users", "playlists", "songs", "artists")})


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated keys in the user tables and among clean feed lines."""
    configure(spark)
    tables = _user_tables(spark, tables_dir)
    tables["raw_tracks"] = _clean(spark, tables_dir)
    return I.check_unique(tables)


def check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows whose parent is missing, over the loaded catalog and the user tables."""
    return I.check_references(_catalog(spark, tables_dir).tables())


def validate_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every integrity violation of the loaded catalog plus the user tables; publishes only a clean catalog."""
    _, violations = publish_if_valid(_catalog(spark, tables_dir), scratch_path(spark, "validated"), CLOCK)
    return violations


def cascade_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete every user whose id is divisible by 10, with cascades, store the reduced tables, and return the memberships."""
    configure(spark)
    cat = user_catalog(spark, tables_dir)
    doomed = cat.app_users.where(F.col("user_id") % 10 == 0).select("user_id")
    after = materialize(I.cascade_delete_users(cat, doomed), ["app_users", "playlists", "playlist_songs"])
    return after.playlist_songs.select("playlist_id", "track_id", "date_added")


def restrict_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests to delete every artist and album; the ones a child still blocks."""
    cat = _catalog(spark, tables_dir)
    _, blocked = I.restrict_delete(cat, cat.artists.select("artist_id"), cat.albums.select("album_id"))
    names = cat.artists.select("artist_id", "name")
    artists = blocked.where(F.col("kind") == "artist").join(
        names.withColumnRenamed("artist_id", "id"), "id"
    ).select("kind", "name", F.col("name").alias("artist"))
    albums = (
        blocked.where(F.col("kind") == "album")
        .join(cat.albums.select(F.col("album_id").alias("id"), "title", "primary_artist_id"), "id")
        .join(names.withColumnRenamed("artist_id", "primary_artist_id").withColumnRenamed("name", "artist"), "primary_artist_id")
        .select("kind", F.col("title").alias("name"), "artist")
    )
    return artists.unionByName(albums)


def cascade_rekey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memberships after shifting every playlist id by 5e12 and every user id by 7e12."""
    configure(spark)
    cat = user_catalog(spark, tables_dir)
    playlist_map = cat.playlists.select(
        F.col("playlist_id").alias("old"), (F.col("playlist_id") + F.lit(5_000_000_000_000)).alias("new")
    )
    user_map = cat.app_users.select(
        F.col("user_id").alias("old"), (F.col("user_id") + F.lit(7_000_000_000_000)).alias("new")
    )
    cat = I.cascade_rekey(cat, "playlists", playlist_map)
    cat = I.cascade_rekey(cat, "app_users", user_map)
    owners = cat.playlists.select("playlist_id", "user_id")
    return cat.playlist_songs.join(owners, "playlist_id", "left").select(
        "playlist_id", "track_id", "date_added", "user_id"
    )


def write_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the loaded catalog to a new folder, read it back, and count each table."""
    cat = _catalog(spark, tables_dir)
    root = scratch_path(spark, "published")
    version = store.write_catalog(cat, root)
    back = store.read_catalog(spark, root, version)
    rows = [(n, back.table(n).count()) for n in TABLE_NAMES]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def read_catalog_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and null counts of the three user tables, read with their declared schemas."""
    configure(spark)
    parts = []
    for name, df in _user_tables(spark, tables_dir).items():
        nulls = sum((F.col(c).isNull().cast("bigint") for c in df.columns), F.lit(0).cast("bigint"))
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(nulls), F.lit(0)).cast("bigint").alias("null_cells"))
            .select(F.lit(name).alias("table_name"), "rows", "null_cells")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def empty_catalog_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a stored copy of the user tables with an empty catalog; rows and columns per table."""
    configure(spark)
    root = scratch_path(spark, "empty")
    store.write_catalog(user_catalog(spark, tables_dir), root)
    version = store.write_catalog(empty_catalog(spark), root)
    back = store.read_catalog(spark, root, version)
    rows = [(n, back.table(n).count(), len(S.CATALOG_TABLES[n].fields)) for n in TABLE_NAMES]
    return spark.createDataFrame(rows, "table_name string, rows bigint, columns int")



# ------------------------------------------------------------------- changes

_CHANGE_RUNS: dict[tuple, tuple[str, object]] = {}


# Requests whose outcome depends on which songs the catalog holds; the others never load the feed.
_SONG_OPS = {"add_song", "add_top_song", "remove_top_song"}


def _start_state(spark: SparkSession, tables_dir: str, op: str | None = None):
    cat = _catalog(spark, tables_dir) if op is None or op in _SONG_OPS else user_catalog(spark, tables_dir)
    return CH.initial_state(spark, cat.app_users, cat.playlists, cat.playlist_songs, cat.songs)


def _requests(spark: SparkSession, tables_dir: str, op: str | None = None) -> DataFrame:
    req = read_table(spark, tables_dir, "api_requests")
    return req if op is None else req.where(F.col("op") == op)


def _single_op(spark: SparkSession, tables_dir: str, op: str):
    """Apply one op's requests to the given tables and commit the changed tables."""
    state = _start_state(spark, tables_dir, op)
    result = CH.apply_requests(state, _requests(spark, tables_dir, op))
    root = scratch_path(spark, f"changes-{op}")
    CL.commit(spark, root, result, 0)
    return CL.all_outcomes(spark, root)


def create_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-up requests applied to app_users: status, new user_id and created_at."""
    return _single_op(spark, tables_dir, "create_user").select("seq", "status", "user_id", "created_at")


def delete_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account deletions with their cascades: status per request."""
    return _single_op(spark, tables_dir, "delete_user").select("seq", "status")


def create_playlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Playlist creations: status, new playlist_id, created_date and updated_at."""
    return _single_op(spark, tables_dir, "create_playlist").select(
        "seq", "status", "playlist_id", "created_date", "updated_at"
    )


def rename_playlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Playlist renames applied in order: status, name and updated_at after each."""
    return _single_op(spark, tables_dir, "rename_playlist").select("seq", "status", "name", "updated_at")


def delete_playlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Playlist deletions with their memberships: status per request."""
    return _single_op(spark, tables_dir, "delete_playlist").select("seq", "status")


def add_playlist_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add-song requests: status and the membership's date_added after each."""
    return _single_op(spark, tables_dir, "add_song").select("seq", "status", "date_added")


def remove_playlist_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove-song requests: status per request."""
    return _single_op(spark, tables_dir, "remove_song").select("seq", "status")


def add_top_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add a genre's best song to the lowest-id playlist of a name: status and target."""
    return _single_op(spark, tables_dir, "add_top_song").select("seq", "status", "playlist_id", "track_id")


def remove_top_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove a genre's best catalog song from a user's named playlist: status per request."""
    return _single_op(spark, tables_dir, "remove_top_song").select("seq", "status")


def playlist_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name each playlist has had and when it applied, from the account and playlist requests."""
    configure(spark)
    ops = ["create_user", "delete_user", "create_playlist", "rename_playlist", "delete_playlist"]
    requests = _requests(spark, tables_dir).where(F.col("op").isin(ops))
    return CL.playlist_name_history(CH.apply_requests(_start_state(spark, tables_dir, "create_user"), requests), requests)


def touch_playlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Playlists named by add-song requests get updated_at = the latest such request's arrival."""
    configure(spark)
    playlists = read_table(spark, tables_dir, "playlists")
    touches = _requests(spark, tables_dir, "add_song").where(F.col("playlist_id").isNotNull()).select(
        "playlist_id", F.col("received_at").alias("at")
    )
    return CL.touch_playlists(playlists, touches).select("playlist_id", "updated_at")


def resolve_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """user_id and playlist_id for top-song removals that name a user and playlist."""
    configure(spark)
    cat = user_catalog(spark, tables_dir)
    return CL.resolve_keys(cat.app_users, cat.playlists, _requests(spark, tables_dir, "remove_top_song"))


def change_log_run(spark: SparkSession, tables_dir: str):
    """Apply the whole request log once per session; (root of the commits, final state)."""
    versions = table_versions(spark, tables_dir, ("track_feed", *USER_TABLES, "api_requests"))
    key = (spark.sparkContext.applicationId, tables_dir, versions)
    if key not in _CHANGE_RUNS:
        root = scratch_path(spark, "change-log")
        final = B.apply_change_log(spark, _start_state(spark, tables_dir), _requests(spark, tables_dir), root)
        _CHANGE_RUNS[key] = (root, final)
    return _CHANGE_RUNS[key]


def apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole request log applied batch by batch: op and status of every request."""
    root, _ = change_log_run(spark, tables_dir)
    return B.outcomes(spark, root).select("seq", "op", "status")


def change_outcome_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per (batch, op, status) after applying the whole log."""
    root, _ = change_log_run(spark, tables_dir)
    return CL.outcome_report(B.outcomes(spark, root))


def change_log_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the change job halfway through the batches, resume it, and report what each batch left stored."""
    configure(spark)
    root, requests = scratch_path(spark, "resumed-log"), _requests(spark, tables_dir)
    start = _start_state(spark, tables_dir)
    # One row per batch.
    batches = sorted(r[0] for r in requests.select("batch_no").distinct().collect())

    def stop_halfway(batch_no: int) -> None:
        if batch_no > batches[(len(batches) + 1) // 2 - 1]:
            raise B.Interrupted(f"stopped at batch {batch_no}")

    try:
        B.apply_change_log(spark, start, requests, root, stop_halfway)
    except B.Interrupted:
        B.apply_change_log(spark, start, requests, root)
    return B.resume_report(spark, root, requests)


def export_table_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the user tables that each batch of the request log added, changed or removed."""
    root, _ = change_log_run(spark, tables_dir)
    return B.exported_changes(spark, root)


def crud_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scripted create/add/rename/remove/delete sequence; row counts before and after."""
    report, _ = CL.crud_round_trip(spark, _start_state(spark, tables_dir), CLOCK)
    return report


def repeated_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose body repeats an earlier request's, with the first such seq."""
    configure(spark)
    return CL.repeated_requests(_requests(spark, tables_dir))


def late_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests received more than an hour after the client sent them."""
    configure(spark)
    return CL.late_requests(_requests(spark, tables_dir), 3600)


# ------------------------------------------------------------------- seeding


def seed_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """app_users after inserting the three demo accounts (existing usernames skipped)."""
    configure(spark)
    users = SD.seed_users(spark, user_catalog(spark, tables_dir).app_users, CLOCK)
    return users.select("user_id", "username", "email")


def seed_playlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Playlists after seeding the demo accounts and their back-dated playlists."""
    configure(spark)
    users, playlists = SG.seeded_user_tables(spark, user_catalog(spark, tables_dir), CLOCK)
    return playlists.join(users.select("user_id", "username"), "user_id", "left").select(
        "username", "name", "created_date"
    )


def _fill(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    cat = _catalog(spark, tables_dir)
    users, playlists = SG.seeded_user_tables(spark, cat, CLOCK)
    where = dict(SG.DEMO_FILLS)[name]
    tracks = SD.top_tracks(cat.songs, SG.FILL_SIZE, None if where is None else F.expr(where))
    return SD.fill_playlists(playlists, cat.playlist_songs, name, tracks, CLOCK).select("playlist_id", "track_id")


def fill_top_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New memberships adding the 12 most popular songs to every 'Top Tracks' playlist."""
    return _fill(spark, tables_dir, "Top Tracks")


def fill_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New memberships adding the 12 most popular acoustic songs to every 'Acoustic Favorites' playlist."""
    return _fill(spark, tables_dir, "Acoustic Favorites")


def fill_by_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New memberships adding the 12 most popular songs with energy >= 0.75 to every 'High Energy Mix'."""
    return _fill(spark, tables_dir, "High Energy Mix")


def seed_demo_playlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole seeding job; memberships of the demo-named playlists, flagged when added now."""
    return SG.demo_memberships(SG.seed_demo_playlists(spark, _catalog(spark, tables_dir), CLOCK))


# ----------------------------------------------------------------- analytics


def genre_feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean audio features per genre."""
    return A.genre_feature_profile(_catalog(spark, tables_dir))


def playlist_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Playlist pairs sharing at least 5 songs."""
    return SIM.playlist_overlap(_catalog(spark, tables_dir), 5)


def approx_distinct_artists_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct credited artists per genre."""
    return A.approx_distinct_artists_per_genre(_catalog(spark, tables_dir))


def approx_popularity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile popularity per genre."""
    return A.approx_popularity_quantiles(_catalog(spark, tables_dir))


def approx_track_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct playlist owners per song."""
    return A.approx_track_reach(_catalog(spark, tables_dir))


def artist_collaboration_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of co-credited artists."""
    return SIM.collaboration_components(_catalog(spark, tables_dir))


def similar_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each song's five nearest songs by audio features."""
    return SIM.similar_tracks(_catalog(spark, tables_dir), 5)


def track_feature_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs grouped into k-means clusters of similar sound."""
    return ML.track_feature_clusters(_catalog(spark, tables_dir))


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, most common genre and mean features of each k-means sound cluster."""
    cat = _catalog(spark, tables_dir)
    return ML.cluster_profile(ML.track_feature_clusters(cat), cat)


def predict_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted genre of every holdout song."""
    return ML.predict_genre(_catalog(spark, tables_dir))


def predict_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted popularity of every holdout song."""
    return ML.predict_popularity(_catalog(spark, tables_dir))


def playlist_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten suggested songs per playlist that it does not hold yet."""
    return ML.playlist_recommendations(_catalog(spark, tables_dir))


def playlist_recommendations_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of each playlist's latest song among suggestions, and among popular songs, learned without it."""
    return ML.recommendation_holdout(_catalog(spark, tables_dir))


def weekly_song_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 songs most added to playlists each week, with last week's rank and weeks on the chart."""
    return LI.weekly_song_chart(_catalog(spark, tables_dir), 25)


def user_year_in_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's year: songs added, playing time, artists, and the top artist and genre."""
    return LI.user_year_in_review(_catalog(spark, tables_dir))


def new_song_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After track_feed_update: for each user, the artists they hold with songs new to them, and the best of these."""
    both = loaded_catalog(spark, tables_dir, feeds=("track_feed", "track_feed_update"), as_of=CLOCK)
    return LI.new_song_alerts(both, _catalog(spark, tables_dir).songs)


def export_user_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export one JSON document per user with everything stored about them but the password hash."""
    return UX.export_users(_catalog(spark, tables_dir), scratch_path(spark, "user-export"))


def songs_added_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every song, the ten songs that most often share playlists with it."""
    return SIM.songs_added_together(_catalog(spark, tables_dir), 10)


def catalog_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load track_feed and then track_feed_update into an empty store; table row counts of each version."""
    configure(spark)
    root = scratch_path(spark, "versions")
    deliveries = {name: read_feed(spark, tables_dir, name) for name in ("track_feed", "track_feed_update")}
    return V.version_row_counts(spark, root, V.load_deliveries(spark, deliveries, root, CLOCK))


def withdraw_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take Lumen Parade out of the stored catalog with all their songs; the playlists affected."""
    return V.withdraw_artist(_catalog(spark, tables_dir), "Lumen Parade", scratch_path(spark, "withdrawn"))


def merge_artist_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge artists spelled in several ways, store the catalog without the others, and list what each artist became."""
    cat = _catalog(spark, tables_dir)
    kept = M.kept_artists(cat)
    root = scratch_path(spark, "merged-artists")
    merged = store.read_catalog(spark, root, store.write_catalog(M.merge_artists(cat, kept), root))
    return M.merge_report(kept, merged)


def merge_duplicate_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge songs listed under several track ids, store the catalog without the others, and list what each song became."""
    cat = _catalog(spark, tables_dir)
    kept = M.kept_recordings(cat)
    root = scratch_path(spark, "merged-recordings")
    merged = store.read_catalog(spark, root, store.write_catalog(M.merge_recordings(cat, kept), root))
    return M.recording_report(kept, merged)


def user_sign_up_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts per sign-up month and how many own a playlist."""
    configure(spark)
    return A.user_sign_up_cohorts(user_catalog(spark, tables_dir))


def feed_listing_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks listed more than once among clean lines, with their spread."""
    return A.feed_listing_conflicts(_clean(spark, tables_dir))


def orphan_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memberships whose track is not a song, and why."""
    return A.orphan_memberships(_catalog(spark, tables_dir), read_feed(spark, tables_dir))


def albums_without_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Albums created only by losing listings."""
    return N.albums_without_songs(_clean(spark, tables_dir))


def artist_catalog_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Albums, credits, first billings and mean popularity per artist."""
    return A.artist_catalog_summary(_catalog(spark, tables_dir))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Playlists, songs and latest change per user."""
    return A.user_activity_summary(_catalog(spark, tables_dir))


def playlist_genre_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs per genre in each playlist."""
    return A.playlist_genre_profile(_catalog(spark, tables_dir))


def playlist_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total playing time and explicit songs per playlist."""
    return A.playlist_durations(_catalog(spark, tables_dir))


def top_songs_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most popular songs of every genre."""
    return A.top_songs_per_genre(_catalog(spark, tables_dir), 10)


def most_added_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 songs in the most playlists."""
    return A.most_added_tracks(_catalog(spark, tables_dir), 50)


def catalog_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popularity and genre changes the later delivery carries for tracks already in the catalog."""
    old = _catalog(spark, tables_dir)
    new = loaded_catalog(spark, tables_dir, feeds=("track_feed_update",), as_of=CLOCK)
    return A.catalog_diff(old, new)


# ----------------------------------------------------------------- streaming


def stream_track_feed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load track_feed as a stream; the songs once every line has arrived."""
    configure(spark)
    return FS.run_feed_load(
        spark,
        f"{tables_dir}/track_feed.parquet",
        scratch_path(spark, "feed-stream"),
        scratch_path(spark, "feed-stream-ckpt"),
    )


def stream_api_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply api_requests as a stream; the memberships after the whole log."""
    start = _start_state(spark, tables_dir)
    final = RS.run_request_stream(
        spark,
        f"{tables_dir}/api_requests.parquet",
        start,
        scratch_path(spark, "request-stream"),
        scratch_path(spark, "request-stream-ckpt"),
    )
    return final.playlist_songs.select("playlist_id", "track_id", "date_added")
