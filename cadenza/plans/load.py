"""The load job: track feed -> staging table -> artists, albums, songs, credits.

``load_catalog`` is all or nothing.  It writes the staging table and the added rows to the
folder of a new version, checks them there, and only then publishes the version.  When
anything fails, it removes that folder.  Loading onto an existing catalog only adds rows:
the stored files stay as they are, and of the stored rows only keys are read again.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cadenza.catalog import Catalog, empty_catalog
from cadenza.functions.rules import first_broken_rule
from cadenza.functions.text import char_length, primary_artist, strip_spaces
from cadenza.operators import normalize as N
from cadenza.operators.integrity import breaks_row_rule, check_added_keys, validate_catalog
from cadenza.session import configure, scratch_path
from cadenza.sources.feed import read_feed, read_table
from cadenza.schema import CATALOG_TABLES, FEED_COLUMNS, FEED_TEXT_COLUMNS
from cadenza.sources.records import exists, file_state, remove_own
from cadenza.sources.store import FILE_SORT, new_version, publish, read_catalog, write_catalog, write_table

# The fixed transaction clock the catalog jobs run with unless told otherwise.
DEFAULT_CLOCK = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)

# Tables the load writes; the user tables are not touched by it.
LOAD_TABLES = ["raw_tracks", "artists", "albums", "songs", "song_artists"]


class LoadError(RuntimeError):
    """The feed cannot be loaded; nothing was written."""


def feed_load_errors(raw: DataFrame) -> DataFrame:
    """What makes a load fail, as (rule, source_row).

    A source_row held by two clean lines; a winning line whose genre is over
    100 characters; a clean line whose track_id is over 64 characters.
    """
    dup = (
        raw.groupBy("source_row")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("duplicate_source_row").alias("rule"), "source_row")
    )
    # Whether the first line of a track is too long needs two numbers per track, not the lines themselves.
    genre = (
        raw.where(primary_artist("artists") != "")
        .groupBy("track_id")
        .agg(F.min("source_row").alias("source_row"), F.min(F.when(char_length("track_genre") > 100, F.col("source_row"))).alias("long"))
        .where(F.col("source_row") == F.col("long"))
        .select(F.lit("genre_too_long").alias("rule"), "source_row")
    )
    track = raw.where(char_length("track_id") > 64).select(F.lit("track_id_too_long").alias("rule"), "source_row")
    return dup.unionByName(genre).unionByName(track)


def stage(feed: DataFrame, path: str) -> None:
    """Write a delivery to ``path`` in one scan, its clean lines apart from those set aside.

    The staging table (read four times by the load) is in ``outcome=clean``.  The other
    folders are named after the first rule that their lines break.
    """
    # The rule check is computed once as a column; the stripped text columns
    # read it instead of repeating the 21-branch expression.
    with_status = feed.withColumn("outcome", F.coalesce(first_broken_rule(), F.lit("clean")))
    clean = F.col("outcome") == F.lit("clean")
    text = set(FEED_TEXT_COLUMNS)
    cols = [
        F.when(clean, strip_spaces(n)).otherwise(F.col(n)).alias(n) if n in text else F.col(n)
        for n, _ in FEED_COLUMNS
    ]
    staged = with_status.select(*cols, "outcome")
    # A delivery of a few large unsplittable files scans in a few tasks, and every later step would
    # inherit that.  Rebalancing deals lines out by row number into parts of like size, more of them
    # for a larger delivery, so that a task can sort its part by outcome in memory.
    staged.hint("rebalance", "source_row").write.partitionBy("outcome").parquet(path)


def materialize(cat: Catalog, tables: list[str]) -> Catalog:
    """Write ``tables`` to a new folder under the checkpoint root and read them back.

    Cuts the lineage of the freshly built tables, so validation and later
    reports scan stored Parquet instead of recomputing the joins.
    """
    spark = cat.raw_tracks.sparkSession
    base = scratch_path(spark, "tables")
    changes = {}
    for name in tables:
        path = f"{base}/{name}"
        write_table(cat.table(name), path, FILE_SORT.get(name))
        changes[name] = spark.read.schema(CATALOG_TABLES[name]).parquet(path)
    return cat.replace(**changes)


def first_problems(df: DataFrame, n: int = 5) -> list[tuple]:
    """Up to ``n`` rows of a problem report; one full job when the report is empty."""
    if df.count() == 0:
        return []
    return [tuple(r) for r in df.take(n)]


def _add_rows(cat: Catalog, table: str, rows: DataFrame, folder: str, as_of: dt.datetime) -> tuple[Catalog, int]:
    """Write rows added to a table as a folder of their own; the catalog with them, and how many break a row rule.

    The rules are counted while the rows are written, so they need no scan of their own.
    """
    broken, path = Observation(f"{table} rules"), f"{folder}/{table}"
    write_table(rows.observe(broken, F.count_if(breaks_row_rule(table, as_of)).alias("rows")), path, FILE_SORT.get(table))
    spark, parts = rows.sparkSession, (*cat.folders.get(table, ()), path)
    stored = spark.read.schema(CATALOG_TABLES[table]).parquet(*parts)
    return cat.replace(**{table: stored}, folders={**cat.folders, table: parts}), broken.get["rows"]


def _with_feed(base: Catalog, folder: str, as_of: dt.datetime) -> Catalog:
    """``base`` with the staged lines in ``folder`` normalized into it; raises LoadError when an added row breaks a rule."""
    staging = f"{folder}/feed/outcome=clean"
    spark = base.artists.sparkSession
    # Without any clean line there is no such folder.
    clean = (staging,) if exists(spark, staging) else ()
    raw = spark.read.schema(CATALOG_TABLES["raw_tracks"]).parquet(*clean) if clean else base.raw_tracks.limit(0)
    problems = first_problems(feed_load_errors(raw))
    if problems:
        raise LoadError(f"feed cannot be loaded: {problems}")
    cat = base.replace(raw_tracks=raw, folders={**base.folders, "raw_tracks": clean})
    broken = {}
    for table, find in (("artists", N.new_artists), ("albums", N.new_albums), ("songs", N.new_songs)):
        rows, last = find(cat, raw, as_of)
        cat, broken[table] = _add_rows(cat.with_last_id(table, last), table, rows, folder, as_of)
    cat, broken["song_artists"] = _add_rows(cat, "song_artists", N.new_credits(cat, raw), folder, as_of)
    added = {name: spark.read.schema(CATALOG_TABLES[name]).parquet(f"{folder}/{name}") for name in broken}
    violations = [(name, rows) for name, rows in broken.items() if rows] or first_problems(check_added_keys(base, added))
    if violations:
        raise LoadError(f"loaded catalog breaks integrity rules: {violations}")
    return cat


def load_catalog(
    spark: SparkSession,
    feed: DataFrame,
    base: Catalog | None = None,
    as_of: dt.datetime = DEFAULT_CLOCK,
    root: str | None = None,
) -> Catalog:
    """Load a feed delivery onto ``base`` (an empty catalog by default) and publish the result.

    Returns the catalog as published under ``root``, by default a new folder below the
    checkpoint root.  Tables of ``base`` that are stored already are not written again.

    Raises :class:`LoadError` when two clean lines share a source_row, a winning genre is
    over 100 characters or a track_id over 64, or when an added row breaks an integrity
    rule.  A failed load publishes nothing and leaves no folder.
    """
    configure(spark)
    base, root, version = base or empty_catalog(spark), (root or scratch_path(spark, "catalog")).rstrip("/"), new_version()
    folder = f"{root}/{version}"
    try:
        stage(feed, f"{folder}/feed")
        for name in [n for n in CATALOG_TABLES if n not in base.folders and n != "raw_tracks"]:
            path = f"{folder}/given_{name}"
            write_table(base.table(name), path, FILE_SORT.get(name))
            stored = spark.read.schema(CATALOG_TABLES[name]).parquet(path)
            base = base.replace(**{name: stored}, folders={**base.folders, name: (path,)})
        cat = _with_feed(base, folder, as_of)
        publish(spark, root, version, cat.folders, cat.last_ids)
    except BaseException:
        remove_own(spark, folder)
        raise
    return read_catalog(spark, root, version)


def publish_if_valid(cat: Catalog, root: str, as_of: dt.datetime = DEFAULT_CLOCK) -> tuple[str | None, DataFrame]:
    """Publish ``cat`` under ``root`` only if it breaks no integrity rule.

    Returns (the published version or None, the violations).  The violations
    are written next to the catalog root so they can be inspected either way.
    """
    spark = cat.raw_tracks.sparkSession
    report = scratch_path(spark, "violations")
    validate_catalog(cat, as_of).write.parquet(report)
    violations = spark.read.parquet(report)
    if violations.limit(1).count():
        return None, violations
    return write_catalog(cat, root), violations


def song_summary(cat: Catalog) -> DataFrame:
    """One row per song: track_id, title, album, primary_artist, genre, popularity,
    duration_seconds, credit_count (distinct credited artists)."""
    credits = cat.song_artists.groupBy("song_id").agg(F.count(F.lit(1)).cast("int").alias("credit_count"))
    albums = cat.albums.select("album_id", F.col("title").alias("album"), "primary_artist_id")
    artists = cat.artists.select(F.col("artist_id").alias("primary_artist_id"), F.col("name").alias("primary_artist"))
    return (
        cat.songs.join(albums, "album_id")
        .join(artists, "primary_artist_id")
        .join(credits, "song_id", "left")
        .select(
            "track_id",
            "title",
            "album",
            "primary_artist",
            "genre",
            "popularity",
            "duration_seconds",
            F.coalesce("credit_count", F.lit(0)).alias("credit_count"),
        )
    )


def user_catalog(spark: SparkSession, tables_dir: str) -> Catalog:
    """An empty catalog holding the user tables found in ``tables_dir``."""
    return empty_catalog(spark).replace(
        app_users=read_table(spark, tables_dir, "app_users"),
        playlists=read_table(spark, tables_dir, "playlists"),
        playlist_songs=read_table(spark, tables_dir, "playlist_songs"),
    )


def table_versions(spark: SparkSession, tables_dir: str, names: tuple[str, ...]) -> tuple:
    """The state of each table's files, which changes when a table is written anew."""
    return tuple(file_state(spark, f"{tables_dir}/{name}.parquet") for name in names)


USER_TABLES = ("app_users", "playlists", "playlist_songs")
_LOADED: dict[tuple, Catalog] = {}


def loaded_catalog(
    spark: SparkSession,
    tables_dir: str,
    feeds: tuple[str, ...] = ("track_feed",),
    as_of: dt.datetime = DEFAULT_CLOCK,
) -> Catalog:
    """The catalog loaded from the feed deliveries in ``tables_dir``, plus its user tables.

    Reports share one load per session: the first call loads and publishes
    the catalog in the session's checkpoint folder, later calls reuse the
    published tables, as queries over a stored catalog would.  A table that
    was written anew since then is loaded again.
    """
    versions = table_versions(spark, tables_dir, feeds + USER_TABLES)
    key = (spark.sparkContext.applicationId, os.path.abspath(tables_dir), feeds, as_of.isoformat(), versions)
    cat = _LOADED.get(key)
    if cat is None:
        configure(spark)
        if len(feeds) > 1:
            # A later delivery loads onto the catalog of the earlier ones.
            cat = loaded_catalog(spark, tables_dir, feeds[:-1], as_of)
        else:
            cat = user_catalog(spark, tables_dir)
        cat = load_catalog(spark, read_feed(spark, tables_dir, feeds[-1]), cat, as_of)
        _LOADED[key] = cat
    return cat
